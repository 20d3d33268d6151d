"""Readers: quoted CSV fields, long keys, and files whose schema differs."""

from __future__ import annotations

import tempfile

import pytest

from truckwise.sources import readings as R
from truckwise.sources.csv import read_csv_table


def test_csv_quotes_line_breaks_and_long_keys(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/a.csv", "w") as out:
        out.write('id,note,size\n9223372036854775807,"say ""hi"", ok",1.5\n2,"two\nlines",na\n')
    table = read_csv_table(spark, folder)
    assert dict(table.dtypes) == {"id": "bigint", "note": "string", "size": "double"}
    assert sorted(map(tuple, table.collect())) == [(2, "two\nlines", None), (9223372036854775807, 'say "hi", ok', 1.5)]


@pytest.mark.parametrize("change", [lambda df: df.drop("diag_codes"), lambda df: df.selectExpr("*", "1 AS extra")])
def test_one_file_with_another_schema_is_an_error(spark, tiny, change):
    folder = tempfile.mkdtemp(prefix="mixed files-")
    rows = spark.read.parquet(f"{tiny}/air_readings.parquet").limit(3).coalesce(1)
    rows.write.mode("append").parquet(folder)
    assert R.read_raw(spark, folder).count() == 3
    change(rows).write.mode("append").parquet(folder)
    with pytest.raises(R.SchemaMismatch):
        R.read_raw(spark, folder)
