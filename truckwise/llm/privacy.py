"""Personal data and the words that give it away.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Around them, the corpus tells which words reveal a protected value: a
word that hardly occurs without it carries nearly all of its information.
Such words are generalised like the values themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import GAP, WORD, map_batches, read, small, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Words on each side of a protected value that may reveal it.
NEAR_WORDS = 8
# A word is generalised when it carries this share of the value's information ...
DISCLOSURE = 0.9
# ... and stands near such values in at least this many different surroundings, so that copies of one text are no evidence.
LEAST_CONTEXTS = 3

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = re.compile(WORD)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        if domain:
            while start > done and LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value, by kind and then by start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def surroundings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``value``, ``word``, ``context``: words near protected values; a context is all words near one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                for kind, start, end in personal_data(text):
                    # Slices end at a word boundary or after 40 characters a word, whichever is nearer.
                    before = WORDS.findall(text[max(0, start - 40 * NEAR_WORDS):start])[-NEAR_WORDS:]
                    after = WORDS.findall(text[end:end + 40 * NEAR_WORDS])[:NEAR_WORDS]
                    words = [w.lower() for w in before + after if not personal_data(w)]
                    value = f"{kind}:{text[start:end].lower()}"
                    rows += [(doc, value, word, " ".join(words)) for word in set(words)]
            ids, *texts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(x, pa.string()) for x in texts)],
                                             ["doc_id", "value", "word", "context"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, value string, word string, context string")


def revealing_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``words`` in the document that disclose some protected value.

    With N documents, n(v) holding value v, n(w) holding word w and n(v, w) both
    close together, w discloses log(N n(v,w) / (n(v) n(w))) of v's log(N / n(v)).
    Surroundings count over all values that w discloses, such as one person's
    address, phone and card. A word seen in ``LEAST_CONTEXTS`` documents can't tell
    them apart, so no value counts for more than log(N / LEAST_CONTEXTS).
    """
    near = stored(surroundings(docs))
    total = docs.count()
    known = F.log(F.lit(total) / F.greatest("with_value", F.lit(LEAST_CONTEXTS)))

    def disclosing(pairs: DataFrame, with_word: str) -> DataFrame:
        shared = F.log(F.lit(total) * F.col("together") / (F.col("with_value") * F.greatest(with_word, "together")))
        return pairs.where((known > 0) & (shared >= DISCLOSURE * known))

    def attested(pairs: DataFrame) -> DataFrame:
        """The words of the pairs with enough surroundings: of one value, or one from each document over all values."""
        by_document = (near.join(small(pairs.select("value", "word")), ["value", "word"])
                       .groupBy("word", "doc_id").agg(F.min("context").alias("context"))
                       .groupBy("word").agg(F.countDistinct("context").alias("contexts")))
        return (by_document.union(pairs.groupBy("word").agg(F.max("contexts")))
                .where(F.col("contexts") >= LEAST_CONTEXTS).select("word").distinct())

    # The documents with a word near any value are a lower bound of those with the word, which
    # rules out common words before the corpus is searched.
    pairs = stored(disclosing(
        near.groupBy("value", "word").agg(F.countDistinct("doc_id").alias("together"),
                                          F.countDistinct("context").alias("contexts"))
        .join(near.groupBy("value").agg(F.countDistinct("doc_id").alias("with_value")), "value")
        .join(near.groupBy("word").agg(F.countDistinct("doc_id").alias("near_values")), "word"), "near_values"))
    held = stored(docs.where("text IS NOT NULL").select(
        "doc_id", F.explode(F.array_distinct(F.split(F.lower("text"), GAP))).alias("word"))
        .join(small(stored(attested(pairs))), "word"))
    counted = pairs.join(held.groupBy("word").agg(F.count("*").alias("with_word")), "word")
    revealing = stored(attested(stored(disclosing(counted, "with_word"))))
    return held.join(small(revealing), "word").groupBy("doc_id").agg(F.collect_set("word").alias("words"))


def sanitise(docs: DataFrame) -> DataFrame:
    """Find personal data and revealing words, and replace them by their kind.

    Returns ``doc_id``, ``spans`` (kind, start, end in code points; by kind, then
    start) and ``sanitised``, one row per input row. Null texts count as empty.
    Rows with a null ``doc_id`` get the patterns only; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts = [], []
            for text, words in zip(batch.column("text").to_pylist(), batch.column("words").to_pylist()):
                text, revealing = text or "", set(words or ())
                found = personal_data(text)
                if revealing:
                    found += [(TERM, *m.span()) for m in WORDS.finditer(text) if m[0].lower() in revealing]
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                parts, done = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in found):
                    if start >= done:
                        parts += [text[done:start], f"[{kind}]"]
                    done = max(done, end)
                texts.append("".join(parts) + text[done:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.string())],
                ["doc_id", "spans", "sanitised"])

    docs = docs.select("doc_id", "text")
    words = small(stored(revealing_words(docs)))
    return map_batches(docs.join(words, "doc_id", "left"), run, f"doc_id long, spans {SPANS}, sanitised string")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = sanitise(read(spark, folder, "documents"))

    def of(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
