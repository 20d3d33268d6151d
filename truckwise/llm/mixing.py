"""Mixing sources to target weights by fitting a word budget exactly.

Documents are counted by exact length. Whole passes over a source come first;
the remaining budget is spread over the lengths in proportion to their counts,
and a bounded knapsack over what is left closes the gap. Documents are then
picked by a seeded hash, as many of each length as the plan says.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truckwise.llm.common import WORD, read, ship_package, stored

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
SEED = 17
# The knapsack closes gaps of up to this many words; larger ones are first narrowed by whole documents.
KNAPSACK_WORDS = 20_000
ROWS_PER_SLICE = 10_000


def source_targets(sizes: dict[str | None, int], share: float = 1.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of code points, null last, weigh 1, 2, 3, repeating. They
    share the total by weight; a source gets at most three times its own
    words, and the excess is shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), [s for s in order if sizes[s] > 0]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > MOST_REPEATS * sizes[s]]
        if not full:
            return {s: 0.0 for s in order} | targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(MOST_REPEATS * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return {s: 0.0 for s in order} | targets


def closest_subset(lengths: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words come closest to ``budget`` from below.

    Bounded knapsack over the sums up to ``budget``, one bit per sum; counts are
    split into powers of two, and the reached sums are walked back.
    """
    items = []
    for length, count in zip(lengths, counts):
        count, part = min(count, budget // length), 1
        while count > 0:
            items.append((length, min(part, count)))
            count -= part
            part *= 2
    reached, steps, mask = 1, [1], (1 << budget + 1) - 1
    for length, times in items:
        reached |= reached << length * times & mask
        steps.append(reached)
        if reached >> budget & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for (length, times), before in reversed(list(zip(items, steps))):
        if not before >> total & 1:
            total -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


def plan_lengths(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """Documents to take of each length (at most ``counts``) for about ``budget`` words."""
    total = sum(length * count for length, count in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [count * budget // total for count in counts]
    left = budget - sum(length * n for length, n in zip(lengths, taken))
    # Long documents leave room for the knapsack only as far as short ones can fill it.
    short = sum(length * (c - n) for length, c, n in zip(lengths, counts, taken) if length <= KNAPSACK_WORDS)
    room = min(KNAPSACK_WORDS, short)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        more = min(counts[i] - taken[i], max(0, left - room) // lengths[i])
        taken[i] += more
        left -= more * lengths[i]
    remaining = [c - n for c, n in zip(counts, taken)]
    if left < 2 * KNAPSACK_WORDS:
        rest = closest_subset(lengths, remaining, left)
    else:  # every remaining document is longer than half of what is left, so one fits at most
        rest = {max((length for length, n in zip(lengths, remaining) if n and length <= left), default=0): 1}
    return [n + rest.get(length, 0) for length, n in zip(lengths, taken)]


def mix_plan(lengths: DataFrame) -> DataFrame:
    """For each source and length: whole passes, and how many documents get one more.

    A task holds the length counts of one source, never its documents.
    """

    def plan(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("size")
        sizes, counts, target = own["size"].tolist(), own["documents"].tolist(), own["target"].iloc[0]
        total = int(own["source_size"].iloc[0])
        passes = min(MOST_REPEATS, int(target // total))
        extra = ([0] * len(sizes) if passes == MOST_REPEATS
                 else plan_lengths(sizes, counts, round(target - passes * total)))
        return own.assign(passes=passes, extra=extra)

    ship_package(lengths.sparkSession)
    return lengths.groupBy("source_key").applyInPandas(
        plan, "source_key string, size long, documents long, source_size long, target double, passes long, extra long")


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    the source) and ``copies`` (0 to 3), one row per input row. Null and empty
    texts have size 0 and are never taken. Sources are few: only one row per
    source reaches the driver. Reruns agree; rows that are equal in ``doc_id``
    tie and share their order. Other columns are ignored.
    """
    spark = docs.sparkSession
    # A source key that holds nulls too, and a seeded position of each document in [0, 2^63).
    sized = stored(docs.select(
        "doc_id", F.to_json(F.struct("source")).alias("source_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1).alias("draw")))
    lengths = stored(sized.groupBy("source_key", "source", "size").agg(F.count("*").alias("documents")))
    sources = lengths.groupBy("source_key", "source").agg(F.sum(F.expr("size * documents")).alias("words")).collect()
    goals = source_targets({row["source"]: row["words"] for row in sources})
    targets = F.broadcast(spark.createDataFrame(
        [(row["source_key"], row["words"], goals[row["source"]]) for row in sources],
        "source_key string, source_size long, target double"))
    group = ["source_key", "size"]
    plan = stored(mix_plan(lengths.where("size > 0").select(*group, "documents").join(targets, "source_key"))
                  .select(*group, "documents", "passes", "extra"))

    # The draw of the last document that a length needs. Large groups are cut into slices by
    # draw, and only documents within a slice are ranked.
    slices = F.ceil(F.col("documents") / ROWS_PER_SLICE)
    drawn = (sized.join(plan.where("extra > 0 AND extra < documents"), group)
             .select(*group, "extra", "draw", "doc_id", F.floor(F.col("draw") / F.lit(2.0**63) * slices).alias("slice")))
    by_slice = Window.partitionBy(*group).orderBy("slice")
    earlier = (drawn.groupBy(*group, "slice").agg(F.count("*").alias("rows"), F.max("extra").alias("extra"))
               .withColumn("before", F.sum("rows").over(by_slice) - F.col("rows"))
               .where("before < extra AND before + rows >= extra").select(*group, "slice", "before"))
    place = F.row_number().over(Window.partitionBy(*group, "slice").orderBy("draw", "doc_id"))
    last = (drawn.join(earlier, [*group, "slice"]).withColumn("place", place)
            .where("before + place = extra").select(*group, F.col("draw").alias("last_draw")))
    plan = stored(plan.join(last, group, "left"))
    extra = F.expr("CASE WHEN extra = documents OR draw <= last_draw THEN 1 ELSE 0 END")
    return sized.join(targets, "source_key", "left").join(plan, group, "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("passes") + extra).otherwise(0).cast("int").alias("copies"))


def take_mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as the plan takes it.

    Rows without a ``doc_id`` can't be planned and are left out.
    """
    copies = mix_sources(docs, seed).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    packed = docs.select("doc_id", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return (packed.join(copies, "doc_id")
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
