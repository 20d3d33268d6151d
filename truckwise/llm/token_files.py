"""Token files for training: the ids of all documents in order, each in as few bits as the vocabulary needs.

A dataset is a folder of files, each with the ids of a run of documents:

    blocks   ids of 65,536 tokens (the last block: fewer), lowest bits first, without gaps
    index    per document its doc_id and the position after its last token, per block its offset (int64)
    tail     magic, bits per id, ids per block, numbers of documents, blocks and tokens, offset of the index

Every part ends with a line feed, since Spark's text writer puts them in place; that way files land whole on
any file system, and a task that is run again leaves no trace. All ids have one width, so a position gives a block
and a bit in it, and numpy unpacks any range at once, also from a memory-mapped file.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches, read
from truckwise.session import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 65_536
TEXT_BYTES = 128_000_000  # of text per file, about; a file is read as a whole and must stay below 2 GB
CHUNK_CHARS = 1_000_000
CACHED_PIECES = 500_000
NO_ID = -2**63  # a null doc_id in a file's index
TAIL = struct.Struct("<8sIIQQQQ")
MAGIC = b"BITPACK1"
# A single space between two other characters always starts a new piece of the text.
BORDER = re.compile(r" (?<=\S )(?=\S)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, one after the other."""
    flags = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(flags[:, :bits], bitorder="little").tobytes()


class TokenFile:
    """One file of packed ids, read from its bytes or from ``np.memmap(path, np.uint8, "r")``."""

    def __init__(self, content: bytes | np.ndarray):
        self.content = np.frombuffer(content, np.uint8) if isinstance(content, bytes) else content
        magic, self.bits, self.block_ids, documents, blocks, self.size, at = TAIL.unpack(
            self.content[-TAIL.size - 1:-1].tobytes())
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        index = self.content[at:at + 8 * (2 * documents + blocks)].view("<i8")
        self.doc_ids, self.ends, self.offsets = np.split(index, [documents, 2 * documents])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, the latter not included."""
        # A 64-bit number at every byte; the tail keeps the last one inside the file.
        words = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        block, place = np.divmod(np.arange(start, stop), self.block_ids)
        bit = place * self.bits
        found = words[self.offsets[block] + (bit >> 3)] >> (bit & 7).astype(np.uint64)
        return (found & np.uint64(2**self.bits - 1)).astype("<u4")

    def document(self, number: int) -> np.ndarray:
        """The ids of the file's document ``number``, counted from 0."""
        return self.ids(self.ends[number - 1] if number else 0, self.ends[number])


class Encoder:
    """The tokenizers library with a cache: pieces that a text repeats are encoded once."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        self.bits = max(1, (self.library.get_vocab_size() - 1).bit_length())
        self.starts_piece = np.zeros(2**self.bits, bool)
        # Byte-level vocabularies write a space as the letter \u0120.
        self.starts_piece[[i for token, i in self.library.get_vocab().items() if token[0] == "\u0120"]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        split = [BORDER.split(text) for text in texts]
        for pieces in split:
            # A space marks the piece that starts a text; it stands for the others' missing one.
            pieces[0] = " " + pieces[0]
        new = list(set().union(*split).difference(self.known))
        # Pieces with no space but the one before them are encoded as one text, where only their first tokens start with a space.
        plain = [piece for piece in new if " " not in piece]
        if plain:
            ids = np.array(self.library.encode_batch_fast([" " + " ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            starts = 4 * np.flatnonzero(self.starts_piece[ids])
            # Other kinds of vocabulary have no such tokens.
            if len(starts) == len(plain):
                ids = ids.tobytes()
                self.known.update(zip(plain, [ids[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(ids)])]))
                new = [piece for piece in new if " " in piece]
        encoded = self.library.encode_batch_fast(
            [piece[1:] if piece[0] == " " else " " + piece for piece in new], add_special_tokens=False)
        for piece, found in zip(new, encoded):
            ids = found.ids
            self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per Python worker; later tasks of the worker reuse it with its cache."""
    return Encoder(tokenizer)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Keys and texts of about ``CHUNK_CHARS`` characters together; a longer text stands alone."""
    keys: list[int | None] = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            if texts and size + len(text) > CHUNK_CHARS:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield keys, texts


def file_parts(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[bytes]:
    """The parts of one file; none without documents."""
    own = None
    held = np.empty(0, "<u4")
    keys, ends, offsets = [], [], []
    offset = total = 0
    for doc_ids, texts in chunks(batches):
        own = encoder(tokenizer)
        encoded = [ids + end_id.to_bytes(4, "little") for ids in own.encode(texts)]
        keys.append([NO_ID if key is None else key for key in doc_ids])
        ends.append(total + np.cumsum([len(ids) // 4 for ids in encoded]))
        total = int(ends[-1][-1])
        held = np.concatenate([held, np.frombuffer(b"".join(encoded), "<u4")])
        full = len(held) - len(held) % BLOCK_IDS
        for start in range(0, full, BLOCK_IDS):
            block = pack(held[start:start + BLOCK_IDS], own.bits)
            offsets.append(offset)
            offset += len(block) + 1
            yield block
        held = held[full:]
    if own is None:
        return
    if len(held):
        block = pack(held, own.bits)
        offsets.append(offset)
        offset += len(block) + 1
        yield block
    yield np.concatenate([*keys, *ends, offsets]).astype("<i8").tobytes()
    yield TAIL.pack(MAGIC, own.bits, BLOCK_IDS, sum(map(len, keys)), len(offsets), total, offset)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      text_bytes: int = TEXT_BYTES) -> None:
    """Encode every text, append ``end_id``, and write all ids to the new folder ``path`` by ascending ``doc_id``.

    Null ``doc_id`` come first, rows of one ``doc_id`` in the order of their texts. A null text counts as
    empty and leaves the end id alone. Other columns are ignored, whatever their names. Also writes
    ``path/index``: for every file its name, the position of its first id among all ids, and their number.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in file_parts(batches, tokenizer.value, end_id):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["value"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / text_bytes))
    ordered = docs.repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    map_batches(ordered, run, "value binary").select(F.col("value").cast("string")).write.option(
        "compression", "none").text(f"{path}/ids")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([TokenFile(c.as_py()).size for c in batch.column("content")])],
                ["path", "ids"])

    found = map_batches(_files(spark, path), sizes, "path string, ids long").select(
        F.regexp_extract("path", "[^/]+$", 0).alias("file"), "ids")
    # One row per file: tasks number their files in the order of doc_id.
    before = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long")).rowsBetween(
        Window.unboundedPreceding, -1)
    found.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/ids").where("length > 0").select("path", "content")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` (binary: little-endian
    unsigned 32-bit integers, with the end id).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file = TokenFile(content.as_py())
                starts = np.concatenate([[0], file.ends[:-1]])
                # Documents that together fill about a block at a time.
                cuts = np.flatnonzero(np.diff(starts // file.block_ids)) + 1
                for first, last in zip([0, *cuts], [*cuts, len(starts)]):
                    ids = file.ids(starts[first], file.ends[last - 1]).tobytes()
                    at = 4 * (np.append(starts[first:last], file.ends[last - 1]) - starts[first])
                    keys = file.doc_ids[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()] * (last - first)), pa.array(keys, mask=keys == NO_ID),
                         pa.array(starts[first:last]),
                         pa.array([ids[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())],
                        ["path", "doc_id", "first", "token_ids"])

    index = spark.read.parquet(f"{path}/index")
    documents = map_batches(_files(spark, path), run, "path string, doc_id long, first long, token_ids binary")
    return documents.withColumn("file", F.regexp_extract("path", "[^/]+$", 0)).join(index, "file").select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "token_ids")


def token_file_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: each document's place and a checksum of its ids."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/truckwise/llm/tokens-{uuid.uuid4().hex}"
    write_token_files(read(spark, folder, "documents"), path,
                      os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
