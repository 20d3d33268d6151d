"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a named, versioned set of rules, so a
new policy or an ablation reads the bits and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import GAP, WHITE, read

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Rules in bit order: name -> condition over the measurements under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 3 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "upper_case": "100 * n_upper > 50 * word_chars",
    "long_words": "word_chars > 40 * n_words",
}

# Policies: (name, version) -> rules that reject a document.
POLICIES: dict[tuple[str, int], tuple[str, ...]] = {
    ("base", 1): ("few_words", "repeated_words"),
    ("corpus", 1): ("few_words", "repeated_words", "symbols", "upper_case", "long_words"),
}
DEFAULT_POLICY = ("corpus", 1)


def policy_mask(policy: tuple[str, int]) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def removed(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """Words covered by runs of five words that occur at least twice, the first occurrence included.

    Windows are sorted by hash, so that equal ones are neighbours; then the
    starts of the repeated ones are walked in order. ``transform(array(x), ...)``
    binds x once for the inner function.
    """
    windows = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at"))))

    def starts(sorted_windows: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, i)["hash"] == x["hash"], F.lit(False))

        return F.transform(F.filter(sorted_windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    covered = F.aggregate(
        F.array_sort(F.get(F.transform(F.array(windows), starts), F.lit(0))),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")),
        lambda done: done["words"])
    return F.when(F.size(words) >= WINDOW, covered).otherwise(0)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements and ``fail_bits`` to every row of ``docs``.

    Bit i of ``fail_bits`` is set when rule i of ``RULES`` fails. Null and empty
    texts measure 0 everywhere and fail ``few_words``. Repeated rows are kept;
    columns of ``docs`` named like a measurement are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = docs.withColumns({
        "words": F.array_remove(F.split(text, GAP), ""),
        "word_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != ""),
    }).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(removed(text, WHITE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(removed(text, SYMBOLS))).cast("long"),
        "n_upper": (F.length(text) - F.length(removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).cast("long"),
        "n_lines": F.size("word_lines").cast("long"),
        "n_dup_lines": (F.size("word_lines") - F.size(F.array_distinct("word_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")).cast("long"),
    }).drop("words", "word_lines")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in enumerate(RULES.values())]
    # The row number makes the bits non-deterministic to the optimizer: a filter on them then stays
    # above the measurements instead of repeating them for every reference.
    return measured.withColumn("fail_bits", F.when(
        F.monotonically_increasing_id() >= 0, sum(bits[1:], bits[0]).cast("long")))


def apply_policy(ledger: DataFrame, policy: tuple[str, int] = DEFAULT_POLICY) -> DataFrame:
    """Add ``kept``: whether the document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame) -> DataFrame:
    """How many documents each rule rejects in each policy, and how many it alone rejects.

    Documents are first counted by their failure bits, so at most 2^rules rows
    are shuffled per partition whatever the corpus size.
    """
    spark = ledger.sparkSession
    rules = spark.createDataFrame(
        [(name, version, policy_mask((name, version)), rule, 1 << list(RULES).index(rule))
         for (name, version), own in POLICIES.items() for rule in own],
        "policy string, version int, mask long, rule string, bit long")
    counts = ledger.groupBy("fail_bits").agg(F.count("*").alias("documents"))
    failed = F.col("fail_bits").bitwiseAND(F.col("mask"))
    hit = failed.bitwiseAND(F.col("bit")) != 0
    return (counts.join(F.broadcast(rules), F.col("fail_bits").bitwiseAND(F.col("bit")) != 0, "right")
            .groupBy("policy", "version", "rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("documents"))), F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(failed == F.col("bit"), F.col("documents"))), F.lit(0)).alias("rejected_alone")))


def keep_good(docs: DataFrame, policy: tuple[str, int] = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with the columns they came with."""
    packed = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return apply_policy(quality_ledger(packed), policy).where("kept").select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    ledger = apply_policy(quality_ledger(read(spark, folder, "documents").select("doc_id", "text")))
    base = F.col("fail_bits").bitwiseAND(F.lit(policy_mask(("base", 1)))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "fail_bits", "n_upper", "n_lines")
