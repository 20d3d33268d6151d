"""Merged tables hold the newest row per key, wherever a merge stops."""

from __future__ import annotations

import tempfile

import pytest

from truckwise.sources import merged, store

SCHEMA = "id bigint, version int, note string"


class Stopped(Exception):
    pass


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _merge(spark, table, rows):
    return merged.merge(spark, table, rows, "id", "version", 4)


def _read(spark, table):
    rows = [tuple(r) for r in merged.read(spark, table, "id", "version", SCHEMA).collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r))


@pytest.fixture
def table():
    return tempfile.mkdtemp(prefix="merged-") + "/t"


def test_newest_version_wins_in_any_order(spark, table):
    assert _read(spark, table) == []
    assert _merge(spark, table, _rows(spark)) == []
    _merge(spark, table, _rows(spark, (1, 5, "new"), (2, 1, "only"), (None, 1, "no key")))
    _merge(spark, table, _rows(spark, (1, 3, "late"), (3, 1, "a"), (3, 2, "b")))
    assert _read(spark, table) == [(1, 5, "new"), (2, 1, "only"), (3, 2, "b"), (None, 1, "no key")]


def test_small_merges_leave_other_files_alone_and_are_gathered(spark, table):
    _merge(spark, table, _rows(spark, *[(i, 0, "first") for i in range(40)]))
    first = set(store.list_dirs(spark, f"{table}/data"))
    _merge(spark, table, _rows(spark, (7, 1, "v1")))
    _, held = merged.holders(spark, table)
    assert sorted(len(m) for m in held.values()) == [1, 1, 1, 2]
    for version in range(2, merged.PIECES + 1):
        _merge(spark, table, _rows(spark, (7, version, f"v{version}")))
    _, held = merged.holders(spark, table)
    assert all(len(m) == 1 for m in held.values())
    assert first <= set(store.list_dirs(spark, f"{table}/data"))
    assert len(merged.unlisted(spark, table)) == merged.PIECES
    got = _read(spark, table)
    assert len(got) == 40 and got[7] == (7, merged.PIECES, f"v{merged.PIECES}")


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stopped_merge_can_be_repeated(spark, table, monkeypatch, stop_at):
    """Stops before each of the steps: merged rows, their list, gathered rows, their list."""
    monkeypatch.setattr(merged, "PIECES", 1)
    monkeypatch.setattr(merged.compact, "__defaults__", (1,))
    before = [(i, 0, "old") for i in range(8)]
    _merge(spark, table, _rows(spark, *before))
    after = [(i, 1, "new") if i < 5 else (i, 0, "old") for i in range(8)]
    steps = iter(range(10))

    def stopping(step):
        def run(*args):
            if next(steps) == stop_at:
                raise Stopped
            return step(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(merged, "_write", stopping(merged._write))
        m.setattr(merged, "_publish", stopping(merged._publish))
        with pytest.raises(Stopped):
            _merge(spark, table, _rows(spark, *after[:5]))
        assert _read(spark, table) == (before if stop_at < 2 else after)
    _merge(spark, table, _rows(spark, *after[:5]))
    assert _read(spark, table) == after


def test_a_second_writer_is_noticed(spark, table):
    _merge(spark, table, _rows(spark, (1, 1, "a")))
    with pytest.raises(FileExistsError):
        store.write_text(spark, f"{table}/lists/{0:020d}", "buckets 4")
