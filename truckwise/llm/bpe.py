"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each Spark task.

A text is split into words by the tokenizer's pattern. Each word starts as one
row per byte; every step joins neighbouring rows with the merge table and
contracts the word's leftmost pair of lowest rank, until no pair can merge.
Decoding joins token ids with their bytes and concatenates them in order.

Memory per task is bounded by one chunk of texts (or the longest single text)
and a word cache that is emptied when full.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, read

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
CHUNK_CHARS = 2_000_000
# New words per query that merges them, and token ids per query that decodes them; both take many times their size.
CONTRACTED_CHARS = 300_000
DECODED_BYTES = 600_000
CACHED_WORDS = 600_000

# One row per token: its word, position, id and right neighbour's id. A word whose
# pairs are all unmergeable is passed on once more, marked done.
CONTRACT_SQL = """
WITH RECURSIVE steps(word, pos, token, next_token, done) AS (
  SELECT word, pos, token, next_token, false FROM word_bytes
  UNION ALL
  SELECT word, pos,
         CASE WHEN pos = spot THEN merged ELSE token END,
         CASE WHEN pos = spot THEN after_next WHEN next_pos = spot THEN merged ELSE next_token END,
         best IS NULL
  FROM (
    SELECT word, pos, token, next_token,
           min(merged_id::BIGINT << 32 | pos) OVER
             (PARTITION BY word ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS best,
           (best & 4294967295)::INTEGER AS spot,
           (best >> 32)::INTEGER AS merged,
           lead(next_token) OVER by_pos AS after_next,
           lead(pos) OVER by_pos AS next_pos,
           lag(pos) OVER by_pos AS last_pos
    FROM steps LEFT JOIN merges ON left_id = token AND right_id = next_token
    WHERE NOT done
    WINDOW by_pos AS (PARTITION BY word ORDER BY pos)
  )
  WHERE best IS NULL OR last_pos IS DISTINCT FROM spot
)
SELECT word, token FROM steps WHERE done ORDER BY word, pos
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '' ORDER BY pos) AS text
FROM tokens JOIN pieces USING (token) GROUP BY doc
"""


class Codec:
    """Encoder and decoder for one rank file, holding an in-process DuckDB database."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks_file.splitlines()) if rank}
        self.pattern = regex.compile(SPLIT)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        merges = [(self.ranks[token[:i]], self.ranks[token[i:]], rank)
                  for token, rank in self.ranks.items() for i in range(1, len(token))
                  if token[:i] in self.ranks and token[i:] in self.ranks]
        left, right, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._create("merges", pa.table({"left_id": left, "right_id": right, "merged_id": merged}))
        # Bytes as the characters from U+0100 on, so that any byte sequence is a DuckDB string.
        pieces = ["".join(chr(256 + b) for b in token) for token in self.ranks]
        self._create("pieces", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "piece": pieces}))

    def _create(self, name: str, rows: pa.Table) -> None:
        self.db.register("rows", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def _contract(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (not empty), as little-endian 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        following = np.append(tokens[1:], -1).astype(np.int32)
        following[ends - 1] = -1
        self.db.register("word_bytes", pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": (np.arange(len(tokens)) - np.repeat(ends - lengths, lengths)).astype(np.int32),
            "token": tokens, "next_token": following}))
        found = self.db.sql(CONTRACT_SQL).to_arrow_table()
        ids = found["token"].to_numpy().astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.bincount(found["word"].to_numpy(), minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self.pattern.findall(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        rest = []
        for word in new:
            rank = self.ranks.get(word.encode())
            if rank is None:
                rest.append(word)
            else:
                self.known[word] = rank.to_bytes(4, "little")
        for part in chunks(rest, CONTRACTED_CHARS):
            self.known.update(zip(part, self._contract([w.encode() for w in part])))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of token ids stands for."""
        return [text for part in chunks(encoded, DECODED_BYTES) for text in self._decode(part)]

    def _decode(self, encoded: list[bytes]) -> list[bytes]:
        counts = np.array([len(ids) // 4 for ids in encoded])
        tokens = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        self.db.register("tokens", pa.table({
            "doc": np.repeat(np.arange(len(encoded), dtype=np.int32), counts),
            "pos": np.arange(len(tokens)), "token": tokens}))
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        texts = dict(zip(found["doc"].to_pylist(), found["text"].to_pylist()))
        return [texts.get(i, "").encode("utf-16-le")[::2] for i in range(len(encoded))]


@functools.lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> Codec:
    """One codec per Python worker; later tasks of the worker reuse it with its word cache."""
    return Codec(ranks_file)


def chunks(texts: Iterable[str | bytes], chars: int) -> Iterator[list]:
    """Lists of whole texts with about ``chars`` characters (or bytes) each; a longer text stands alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit
    integers) and ``decoded`` (binary: the bytes that the ids stand for), one
    row per input row. A null text counts as empty and has no tokens. Other
    columns are ignored, whatever their names; a null or repeated ``doc_id``
    is returned as it is.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = codec(ranks.value)
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids: dict[str, bytes] = {}
            decoded: dict[str, bytes] = {}
            for chunk in chunks(dict.fromkeys(texts), CHUNK_CHARS):
                encoded = own.encode(chunk)
                ids.update(zip(chunk, encoded))
                decoded.update(zip(chunk, own.decode(encoded)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([ids[t] for t in texts], pa.binary()),
                 pa.array([decoded[t] for t in texts], pa.binary())],
                ["doc_id", "token_ids", "decoded"])

    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")),
                       run, "doc_id long, token_ids binary, decoded binary")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(read(spark, folder, "documents"), path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
