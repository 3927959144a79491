"""Merges into partitioned stores, also when one is cut short."""

from __future__ import annotations

import shutil

import pytest

from ticklake.sources import store


def test_a_merge_cut_short_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "store"), "day string, id long, value string"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    store.merge_into(spark, path, rows(("1", 1, "a"), ("1", 2, "a"), ("2", 3, "a")), ["day", "id"], ["day"])
    write = store.write_partitioned

    def broken(df, to, by, mode="overwrite"):
        if to == path:  # the old partition is gone and nothing has taken its place
            shutil.rmtree(f"{path}/day=1")
            raise OSError("lost the driver")
        return write(df, to, by, mode)

    monkeypatch.setattr(store, "write_partitioned", broken)
    with pytest.raises(OSError, match="lost the driver"):
        store.merge_into(spark, path, rows(("1", 2, "b"), ("1", 4, "b")), ["day", "id"], ["day"])
    monkeypatch.setattr(store, "write_partitioned", write)
    found = store.merge_into(spark, path, rows(("2", 5, "c")), ["day", "id"], ["day"])
    want = {("1", 1, "a"), ("1", 2, "b"), ("1", 4, "b"), ("2", 3, "a"), ("2", 5, "c")}
    assert sorted((r.day, r.id, r.value) for r in found.collect()) == sorted(want)
    assert not store.finish_merge(spark, path, found.schema, ["day"])
