"""Delimited-text tables: header row, missing-value tokens and number inference.

Every column is read as text and missing tokens become null.  A column whose
every present value is a whole number becomes bigint, one whose every present
value parses as a number becomes double (whole numbers beyond 64 bits
included), and anything else stays text.  Deciding the kinds is one aggregate
pass over the table.

Quoted fields may hold separators, doubled quotes and line breaks.  Spark's own
reader can't split a file whose fields hold line breaks.  Here a large file is
read in blocks all the same: a line break ends a record when an even number of
quotes stands before it, so the number of quotes in each block tells whether
the next one begins inside a field.  Quotes must therefore be balanced, as they
are when text with quotes is quoted and its quotes are doubled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from truckwise.functions.columns import READER_MISSING_TOKENS, null_tokens, parse_number, parses_as_number, trimmed
from truckwise.session import ship_by_value

# Python workers get these functions with the job; they need not have the package.
ship_by_value(sys.modules[__name__])

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
WHOLE, HEAD, TAIL = 0, 1, 2


class Records:
    """Cuts the lines of one block of a file into records, however many lines come at a time.

    ``inside`` says that the block begins within a quoted field, ``header`` that its first record is to be left out.
    """

    def __init__(self, inside: bool, header: bool):
        self.inside, self.header = inside, header
        self.open = pa.array([], pa.string())

    def add(self, lines: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Whole records, and the rest of one that began in an earlier block."""
        lines = pa.concat_arrays([self.open, lines])
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside
        # Before each line and behind the last: does a record begin here?
        cuts = np.flatnonzero(np.append(self.inside, quotes % 2) == 0)
        self.open = lines
        if len(cuts):
            if self.inside:
                yield HEAD, pa.array(["\n".join(lines[:cuts[0]].to_pylist())])
            records = pc.binary_join(pa.ListArray.from_arrays(cuts.astype(np.int32), lines), "\n")
            yield WHOLE, records[1:] if self.header else records
            self.inside, self.header, self.open = False, self.header and not len(records), lines[cuts[-1]:]

    def finish(self) -> Iterator[tuple[int, pa.Array]]:
        """What the block leaves open."""
        if len(self.open):
            yield HEAD if self.inside else TAIL, pa.array(["\n".join(self.open.to_pylist())])


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: every record of the files but their headers, as it is written."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = lines.groupBy("path", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Blocks that begin inside a field: at most one row per block of a file, usually hardly any.
    inside = {(r["path"], r["block"]) for r in quotes.select("path", "block", F.sum("n").over(before).alias("n")).where(
        "n % 2 = 1").collect()}
    sent = spark.sparkContext.broadcast(inside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, records = None, Records(False, False)

        def rows(parts: Iterator[tuple[int, pa.Array]]) -> Iterator[pa.RecordBatch]:
            for part, texts in parts:
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()),
                     pa.array([part] * n, pa.int32()), texts], ["path", "block", "part", "record"])

        for batch in batches:
            # A task may read several blocks, one after the other.
            paths, blocks = batch.column("path"), batch.column("block")
            changes = pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1]))
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                here = (paths[start].as_py(), blocks[start].as_py()) if stop > start else place
                if here != place:
                    yield from rows(records.finish())
                    place, records = here, Records(here in sent.value, here[1] == 0)
                yield from rows(records.add(batch.column("value")[start:stop]))
        yield from rows(records.finish())

    records = lines.mapInArrow(run, "path string, block long, part int, record string")
    whole = records.where(F.col("part") == WHOLE).select("record")
    if not inside:
        return whole
    # A record that crosses blocks: the start in one, the rest in the next ones. At most two rows per block.
    order = Window.partitionBy("path").orderBy("block", "part")
    torn = records.where(F.col("part") != WHOLE).withColumn("number", F.count_if(F.col("part") == TAIL).over(order))
    mended = torn.groupBy("path", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("pieces"))
    return whole.union(mended.select(F.array_join("pieces.record", "\n")))


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """All columns of CSV files with a header, as text; an empty field is null or an empty text.

    Column names must be free of line breaks.

    ``multi_line=False`` is for files known to have no line breaks in fields, and needs one pass only.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    plain = spark.read.options(**options, header="true", inferSchema="false", multiLine="false").csv(path)
    if not multi_line:
        return plain
    schema = ", ".join("`{}` string".format(c.replace("`", "``")) for c in plain.columns)
    # A line may end in a carriage return and a line feed.
    record = F.regexp_replace("record", "\r$", "")
    parsed = split_records(spark, path).where(F.length(record) > 0).select(
        F.from_csv(record, schema, {**options, "multiLine": "true"}).alias("_r"))
    return parsed.select("_r.*")


def read_csv_table(spark: SparkSession, path: str, na_tokens=READER_MISSING_TOKENS, sep: str = ",",
                   multi_line: bool = True) -> DataFrame:
    raw = read_csv_text(spark, path, sep, multi_line)
    cleaned = raw.select(*[null_tokens(F.col(f"`{c}`"), na_tokens).alias(c) for c in raw.columns])
    # Count, per column, present values that are not numbers, and those that are not integers.
    cols = {c: F.col(f"`{c}`") for c in cleaned.columns}
    counts = cleaned.agg(
        *[F.count_if(v.isNotNull() & ~parses_as_number(v)).alias(f"n_{i}") for i, v in enumerate(cols.values())],
        *[F.count_if(v.isNotNull() & ~(trimmed(v).rlike(INTEGER_PATTERN) & trimmed(v).try_cast("bigint").isNotNull()))
          .alias(f"i_{i}") for i, v in enumerate(cols.values())],
    ).first()
    out = []
    for i, (c, v) in enumerate(cols.items()):
        if counts[f"i_{i}"] == 0:
            out.append(trimmed(v).try_cast("bigint").alias(c))
        elif counts[f"n_{i}"] == 0:
            out.append(parse_number(v).alias(c))
        else:
            out.append(v.alias(c))
    return cleaned.select(*out)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, na_tokens=READER_MISSING_TOKENS,
                   sep: str = ",") -> DataFrame:
    """CSV files whose columns are known: the columns of ``schema`` with their types, missing tokens as null.

    Times without a zone are in UTC. A value that its type can't hold is an error, not a gap.
    """
    raw = read_csv_text(spark, path, sep)
    columns = []
    for f in schema.fields:
        value = null_tokens(F.col(f"`{f.name}`"), na_tokens)
        if isinstance(f.dataType, T.TimestampType):
            value = F.when(value.rlike(r"(Z|[+-]\d\d:\d\d)$"), value).otherwise(F.concat(value, F.lit("Z")))
        columns.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*columns)
