"""Chat conversations as training text that parses back to exactly the same turns.

A turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Each
turn is rendered, read again by the parser and compared with its source; where
they differ, the text holds a control string and is escaped until they agree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truckwise.llm.common import map_batches

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a reserved string, those of other chat formats included.
REST = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
RESERVED = re.compile(r"[<\[]" + REST)
PLAIN = re.compile(r"([<\[])(\\*)" + REST)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + REST)


def escape(text: str) -> str:
    """One more backslash inside every reserved string; ``unescape`` takes it out again."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a formatted text: role, text, and where the text stands in ``formatted``.

    Raises ValueError on text that the grammar doesn't allow.
    """
    turns, at = [], 0
    while at < len(formatted):
        begin = formatted.find("\n", at)
        end = formatted.find(END, begin)
        if not formatted.startswith(START, at) or begin < 0 or end < 0:
            raise ValueError(f"no turn at {at}")
        role, text = formatted[at + len(START):begin], formatted[begin + 1:end]
        if RESERVED.search(role) or RESERVED.search(text):
            raise ValueError(f"reserved string in the turn at {at}")
        turns.append((unescape(role), unescape(text), begin + 1, end))
        at = end + len(END)
    return turns


def format_turn(role: str | None, text: str | None) -> str:
    """One turn that parses back to itself. Nulls count as empty; a line feed in a role becomes a space."""
    role, text = (role or "").replace("\n", " "), text or ""
    content, name = text, role
    while True:
        formatted = f"{START}{name}\n{content}{END}"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        content, name = escape(text), escape(role)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text and the ``loss_spans`` to learn from.

    Turns are joined in the order of ``turn`` (nulls first), ties by role and
    text; repeated rows stay. Spans are code points of the assistant's texts,
    end exclusive. Rows stream through a task in order, which holds one
    conversation at a time. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, spans, size, done = None, [], [], 0, []

        def out() -> pa.RecordBatch:
            ids, texts, masks = zip(*done)
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(masks, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if parts and conv != current:
                    done.append((current, "".join(parts), spans))
                    parts, spans, size = [], [], 0
                turn = format_turn(role, text)
                if role == LEARNED_ROLE:
                    spans.append({"start": size + turn.index("\n") + 1, "end": size + len(turn) - len(END)})
                current, size = conv, size + len(turn)
                parts.append(turn)
            if done:
                yield out()
        if parts:
            done.append((current, "".join(parts), spans))
            yield out()

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return map_batches(ordered, run, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the formatted text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                found = parse(formatted)
                whole = "".join(f"{role}\n{text}\n" for role, text, _, _ in found)
                learned = "".join(unescape(formatted[s["start"]:s["end"]]) for s in spans)
                rows.append((len(found), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest()))
            columns = zip(*rows) if rows else ((), (), (), ())
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds)), batch.column("formatted_chars")],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_conversations(turns).withColumn("formatted_chars", F.length("formatted").cast("long"))
    return map_batches(formatted, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
