"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

from truckwise.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANKS_FILE)
TEXTS = [None, "", " ", "The trucks' brakes weren't checked.\n\n  Überprüfung 12345  ", "<|endoftext|> \x00  ",
         "é́ 中文字符 🚚🚚", "ab" * 3000, "!" * 700, "  \t \r\n x", "xyzzyqqq unmergeable zqxjkvbw"]


def test_same_ids_as_tiktoken(documents):
    with open(RANKS, "rb") as file:
        ranks = bpe.Codec(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = documents([*enumerate(TEXTS), (3, TEXTS[3]), (None, "no key")])
    rows = bpe.encode_documents(docs, RANKS).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no key" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_empty_table(documents):
    assert bpe.encode_documents(documents([]), RANKS).count() == 0


def test_new_words_are_merged_a_few_at_a_time(monkeypatch):
    with open(RANKS, "rb") as file:
        codec = bpe.Codec(file.read())
    sizes = []
    contract = codec._contract
    monkeypatch.setattr(codec, "_contract", lambda words: sizes.append(sum(map(len, words))) or contract(words))
    # Words made up for the test, nearly all of several tokens.
    text = " ".join(str(i).translate(str.maketrans("0123456789", "qzxjkvwbyp")) for i in range(80_000))
    assert codec.decode(codec.encode([text])) == [text.encode()]
    assert len(sizes) > 1 and max(sizes) <= bpe.CONTRACTED_CHARS
