"""Tables whose rows are replaced batch by batch, against a plain dictionary."""

import random

import pytest

from landledger.streaming import segments


def _rows(spark, table):
    df = segments.current_rows(spark, table)
    return sorted(map(tuple, df.collect())) if df is not None else []


def _batch(spark, table, epoch, changes):
    """``changes``: the new values of each replaced key; an empty list empties the key."""
    segments.merge_segments(spark, table, epoch)
    if changes:
        rows = spark.createDataFrame([(k, v) for k, vs in changes.items() for v in vs], "k long, v long")
        keys = spark.createDataFrame([(k,) for k in changes], "k long")
        segments.replace_rows(rows.coalesce(1), keys.coalesce(1), table, epoch)


def test_reading_stays_cheap_and_right(spark, tmp_path):
    table, want, rng = str(tmp_path / "t"), {}, random.Random(3)
    assert _rows(spark, table) == []
    for epoch in range(66):
        changes = {k: [epoch * 10 + i for i in range(rng.randrange(3))]
                   for k in rng.sample(range(9), rng.randrange(4))}
        _batch(spark, table, epoch, changes)
        want |= changes
        if epoch in (0, 7, 8, 9, 40, 63, 64, 65):
            assert _rows(spark, table) == sorted((k, v) for k, vs in want.items() for v in vs)
    assert len(segments.live_segments(spark, table)) <= 3
    assert _rows(spark, table) == sorted((k, v) for k, vs in want.items() for v in vs)


def test_stopped_merge_and_repeated_batch(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    for epoch in range(8):
        _batch(spark, table, epoch, {epoch % 3: [epoch]})
    want = [(0, 6), (1, 7), (2, 5)]

    def stop_before_keys(rows, keys, table, level, index):
        rows.write.parquet(f"{table}/{level}/{index}/stopped/rows")
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(segments, "_write", stop_before_keys)
        segments.merge_segments(spark, table, 8)
    assert _rows(spark, table) == want
    for _ in range(2):
        _batch(spark, table, 8, {0: [80, 81], 1: []})
        assert _rows(spark, table) == [(0, 80), (0, 81), (2, 5)]
    assert len(segments.live_segments(spark, table)) == 2
