"""CSV with line breaks in fields: split at any byte, the records are those of Python's csv module."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import types as T

from truckwise.sources import csv as C


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 64 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def written(path, rows):
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    path.write_text(text.getvalue(), encoding="utf-8", newline="")


def test_records_survive_any_split(spark, tmp_path, small_blocks):
    random.seed(2)
    pieces = ["a", "é", '"', ",", "\n", "\n\n", "\\", " ", "x" * 40, "line\r\nbreak", "''"]
    expected = []
    for name in ("one", "two"):
        rows = [(str(i), "".join(random.choices(pieces, k=random.randint(1, 9))), "end") for i in range(120)]
        rows[7] = ("7", "long\n" * 100, "end")  # spans many blocks
        written(tmp_path / f"{name}.csv", [("id", "no,te", "last"), *rows])
        expected += rows
    found = C.read_csv_text(spark, str(tmp_path))
    assert found.columns == ["id", "no,te", "last"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_types_and_tokens(spark, tmp_path):
    written(tmp_path / "t.csv", [("n", "when", "price", "word"), ("7", "2024-02-29 12:00:00.000001", "1.50", " NA "),
                                 ("", "2024-02-29T12:00:00+02:00", "na", "NA")])
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("when", T.TimestampType()),
                           T.StructField("price", T.DecimalType(12, 2)), T.StructField("word", T.StringType())])
    rows = C.read_typed_csv(spark, str(tmp_path), schema).selectExpr(
        "n", "unix_micros(`when`)", "string(price)", "word").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(7, 1709208000000001, "1.50", " NA "), (None, 1709200800000000, None, None)], key=str)


def test_wrong_value_is_an_error(spark, tmp_path):
    written(tmp_path / "t.csv", [("n",), ("seven",)])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        C.read_typed_csv(spark, str(tmp_path), T.StructType([T.StructField("n", T.LongType())])).collect()
