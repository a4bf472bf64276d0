"""Capture-run ingestion: one set-based fold equals applying runs one at a time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import ingest
from orderlake.sources import tables
from tests.conftest import assert_same_rows

PAGE_TABLES = ("ingest_runs", "list_pages", "detail_pages")


def _linked_base(src: str, dst: str) -> str:
    """A base folder whose page tables are the source's and whose stored tables we write."""
    for t in PAGE_TABLES:
        os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    return dst


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_all_runs_equals_runs_applied_in_order(spark, request, scratch, which):
    src = request.getfixturevalue(which)
    whole = ingest.apply(spark, src)
    runs = (tables.ingest_runs(spark, src).orderBy("started_at", "run_id")
            .select("run_id").collect())
    current = {"stored_orders": tables.stored_orders(spark, src),
               "stored_customers": tables.stored_customers(spark, src),
               "stored_items": tables.stored_items(spark, src)}
    counters = []
    for i, r in enumerate(runs):
        step = os.path.join(scratch, f"step{i}")
        os.makedirs(step)
        _linked_base(src, step)
        for name, df in current.items():
            df.write.parquet(os.path.join(step, f"{name}.parquet"))
        res = ingest.apply(spark, step, run_id=r["run_id"])
        counters += [tuple(x) for x in res["counters"].collect()]
        current = {"stored_orders": res["orders"], "stored_customers": res["customers"],
                   "stored_items": res["items"]}
        current = {k: spark.createDataFrame(v.collect(), schemas.TABLE_SCHEMAS[k])
                   for k, v in current.items()}
    for key, name in (("orders", "stored_orders"), ("customers", "stored_customers"),
                      ("items", "stored_items")):
        assert_same_rows([tuple(x) for x in whole[key].collect()],
                         [tuple(x) for x in current[name].collect()])
    assert_same_rows([tuple(x) for x in whole["counters"].collect()], counters)


def test_counter_laws(spark, sf001):
    stats = ingest.run_stats(spark, sf001)
    from orderlake.plans.capture import capture_views
    v = capture_views(spark, sf001, parse=False)
    capped = {r["run_id"]: r["count"] for r in v.capped.groupBy("run_id").count().collect()}
    rows = stats.collect()
    assert len(rows) == tables.ingest_runs(spark, sf001).count()
    for r in rows:
        assert r["customers"] + r["skipped"] == r["orders"]
        assert r["orders"] + r["errors"] == capped.get(r["run_id"], 0)
        assert r["failed"] == (2 * r["errors"] > r["orders"])


def test_rerun_adds_no_keys(spark, sf0001, scratch):
    rid = ingest.latest_run_id(spark, sf0001)
    first = ingest.apply(spark, sf0001, run_id=rid)
    base = _linked_base(sf0001, scratch)
    for key, name in (("orders", "stored_orders"), ("customers", "stored_customers"),
                      ("items", "stored_items")):
        first[key].write.parquet(os.path.join(base, f"{name}.parquet"))
    again = ingest.apply(spark, base, run_id=rid)
    assert again["orders"].count() == first["orders"].count()
    assert again["customers"].count() == first["customers"].count()
    # Customers written without an email are still unknown, so a rerun may rewrite
    # them; it never adds keys.
    assert again["items"].count() == first["items"].count()


def test_ingest_run_writes_then_gates(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    counters = ingest.ingest_run(spark, sf0001, out_dir=out)
    assert counters.count() == 1
    for name in ("orders", "customers", "items", "quarantine", "counters"):
        assert os.path.isdir(os.path.join(out, name, "_COMMITTED"))
    # A second call reuses the committed output instead of writing again.
    before = os.path.getmtime(os.path.join(out, "orders"))
    ingest.ingest_run(spark, sf0001, out_dir=out)
    assert os.path.getmtime(os.path.join(out, "orders")) == before
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(r["reason"] for r in quarantine.collect()) <= {"missing", "failed"}
    assert counters.first()["errors"] == quarantine.count()
    assert counters.filter(F.col("failed")).count() in (0, 1)
