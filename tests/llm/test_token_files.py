"""Packed token files against the tokenizers library and plain bit strings."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from truckwise.llm import token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER_FILE)
TEXTS = [None, "", " ", "The trucks'  brakes   weren't checked.\n \n  12345  ", "<|endoftext|> \x1c \x85 x", "é́ 中文 🚚", "ab" * 70_000,
         "one two three " * 9_000]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packs_lowest_bits_in_order(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, np.uint64)
    number = int.from_bytes(token_files.pack(ids, bits), "little")
    assert [number >> (i * bits) & 2**bits - 1 for i in range(1001)] == ids.tolist()


def test_files_hold_all_ids_in_order(spark, documents):
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    rows = [*enumerate(TEXTS), (None, "no key"), (3, "repeated key")]
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(documents(rows), path, TOKENIZER, text_bytes=50_000)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc_id, start, ids))
        start += len(ids)
    found = token_files.read_token_files(spark, path).collect()
    assert sorted([(r["doc_id"], r["start"], np.frombuffer(r["token_ids"], "<u4").tolist()) for r in found],
                  key=lambda r: r[1]) == expected
    # The same ids by random access, straight from the files.
    firsts = {r["file"]: r["start"] for r in spark.read.parquet(f"{path}/index").collect()}
    everything = np.concatenate([ids for _, _, ids in expected])
    for name in glob.glob(f"{path}/ids/part-*"):
        file = token_files.TokenFile(np.memmap(name, np.uint8, "r"))
        first = firsts[os.path.basename(name)]
        assert file.ids(file.size // 3, file.size).tolist() == everything[first + file.size // 3:first + file.size].tolist()
        assert file.document(len(file.doc_ids) - 1)[-1] == token_files.END_ID


def test_empty_table(spark, documents):
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(documents([]), path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("name, together", [(token_files.TOKENIZER_FILE, True), ("word_bpe_49k.json", False)])
def test_new_pieces_are_encoded_together(name, together):
    with open(os.path.join(os.path.dirname(TOKENIZER), name), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    library, sent = encoder.library, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.library = Recorder()
    texts = [text or "" for text in TEXTS] + [" ".join(f"word{i}," for i in range(500))]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        found.ids for found in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert (len(sent) < 50) == together
