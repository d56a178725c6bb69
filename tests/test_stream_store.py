"""Versioned stream tables: whole for readers, bounded in folders, harmless to repeat."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyspark.sources.tables import load_tables
from tallyspark.streaming import sales, store
from tallyspark.streaming.store import BatchStore, read_version, write_version


def _totals(rows):
    return {r["key"]: r["n"] for r in rows.groupBy("key").agg(F.sum("n").alias("n")).collect()}


def test_batches_are_merged_and_keep_their_sums(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "FAN", 3)
    added = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    batches = BatchStore(spark, f"{scratch}/sums", "n long, key long", ("key",), added)
    assert batches.read().count() == 0
    want = {}
    for batch_id in range(11):
        rows = spark.createDataFrame([(1, batch_id % 3), (1, 7)][:batch_id % 4], "n long, key long")
        for _ in range(2 if batch_id in (2, 5, 8) else 1):  # repeated after a stop
            batches.add(rows, batch_id)
        assert _totals(batches.read()) == want  # readers keep the version before
        batches.publish(batch_id)
        for r in rows.collect():
            want[r["key"]] = want.get(r["key"], 0) + r["n"]
        assert _totals(batches.read()) == want
    assert len(batches.folders(11)) == 2 + 0 + 1
    assert max(len(batches.folders(n)) for n in range(700)) <= 2 * 6


def test_readers_find_a_whole_table_after_a_stop(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    assert read_version(spark, path, "id long").count() == 0
    write_version(spark.range(3), path, 0)
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            write_version(spark.range(5), path, 1)
    assert read_version(spark, path, "id long").count() == 3
    write_version(spark.range(5), path, 1)
    assert read_version(spark, path, "id long").count() == 5


def test_category_revenue_survives_a_stop_in_mid_write(spark, scratch, monkeypatch):
    t = load_tables(spark, data_dir("sf0.001"))
    landing, out, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    run = lambda: sales.category_revenue_stream(spark, landing, t.products, t.categories, out, cp)
    t.order_details.write.parquet(landing)
    run()
    before = sales.read_category_revenue(spark, out).collect()
    t.order_details.write.mode("append").parquet(landing)

    def stop(*_):
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(store, "publish", stop)
        with pytest.raises(Exception, match="stopped before"):
            run()
    assert sales.read_category_revenue(spark, out).collect() == before
    run()
    after = sales.read_category_revenue(spark, out).collect()
    assert all(abs(b["TotalRevenue"] - 2 * a["TotalRevenue"]) <= 1 for a, b in zip(before, after))
