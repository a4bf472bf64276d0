"""Capture-run ingestion jobs: one run, all runs, counters and merges.

``ingest_all_runs`` applies every run in (started_at, run_id) order as a single
set-based fold per table (see :mod:`orderlake.operators.ingest`), writes the
final tables, the per-run quarantine and the counters to a new location, and
only then evaluates the error gate.  ``ingest_run`` does the same for one run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import discovery, ingest
from orderlake.plans.capture import CaptureViews, capture_views
from orderlake.plans.page_store import PageStore, default_store
from orderlake.plans.staging import stage
from orderlake.sources import storage, tables


class RunFailed(RuntimeError):
    """Raised after the writes when a run fails the error gate."""


def _stored(spark, base_dir):
    """The three stored tables, created empty with their schemas when absent."""
    from orderlake.plans.setup import ensure_table
    return tuple(ensure_table(spark, base_dir, name)
                 for name in ("stored_orders", "stored_customers", "stored_items"))


def _restrict(v: CaptureViews, run_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    runs = v.runs.join(run_ids, "run_id", "left_semi")
    pages = v.pages.join(run_ids, "run_id", "left_semi")
    matched = v.matched.join(run_ids, "run_id", "left_semi")
    return runs, pages, matched


def apply(spark: SparkSession, base_dir: str, run_id: int | None = None,
          cumulative: bool = True, views: CaptureViews | None = None) -> dict[str, DataFrame]:
    """Tables and counters after applying one run (``run_id``) or all runs."""
    v = views or capture_views(spark, base_dir)
    orders, customers, items = _stored(spark, base_dir)
    runs, pages, matched = v.runs, v.pages, v.matched
    if run_id is not None:
        ids = v.runs.filter(F.col("run_id") == F.lit(run_id)).select("run_id")
        runs, pages, matched = _restrict(v, ids)
    matched, pages = stage(spark, matched), stage(spark, pages)  # all five results read them
    result = ingest.apply_runs(orders, customers, items, runs, pages, matched, cumulative)
    result["quarantine"] = discovery.quarantine_failed_pages(matched)
    return result


def latest_run_id(spark: SparkSession, base_dir: str) -> int:
    """The most recently started run (ties: the greatest run_id)."""
    row = (tables.ingest_runs(spark, base_dir)
           .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first())
    return row["run_id"]


def _input_state(spark, base_dir):
    """What an application of runs depends on: the state of all its input files."""
    names = ("ingest_runs", "list_pages", "detail_pages", "stored_orders", "stored_customers", "stored_items")
    return storage.fingerprint(spark, [tables.table_path(base_dir, n) for n in names])


def _out(spark, job, base_dir, suffix=""):
    tag = hashlib.sha1((base_dir + suffix).encode()).hexdigest()[:12]
    return f"{storage.work_root(spark)}/orderlake/{job}/{tag}"


def _write_all(spark: SparkSession, result: dict[str, DataFrame], out: str) -> None:
    """Write each output once; a rerun skips outputs already committed."""
    for name in ("orders", "customers", "items", "quarantine", "counters"):
        path = f"{out}/{name}"
        if not storage.committed(spark, path):
            storage.write_parquet(result[name], path)
            storage.write_marker(spark, path)


def apply_stored_runs(spark: SparkSession, stored: tuple[DataFrame, DataFrame, DataFrame], store: PageStore,
                      runs: DataFrame) -> dict[str, DataFrame]:
    """Tables, counters and quarantine after applying ``runs``, whose pages ``store`` holds, to the ``stored`` tables."""
    ids = runs.select("run_id")
    pages, matched = (store.read(part).join(ids, "run_id", "left_semi") for part in ("pages", "matched"))
    return ingest.apply_runs(*stored, runs, pages, matched) | {"pages": pages, "quarantine": store.read("quarantine").join(ids, "run_id", "left_semi")}


def ingest_run(spark: SparkSession, base_dir: str, run_id: int | None = None,
               out_dir: str | None = None, enforce_gate: bool = True, store_dir: str | None = None) -> DataFrame:
    """Run one capture run end to end and return its counters row.

    Only this run's pages are parsed, and none that the page store in ``store_dir``
    holds.  Tables, quarantine and counters are written before the gate is
    evaluated; then a failing run raises :class:`RunFailed`, unless ``enforce_gate`` is off.
    Without ``run_id`` the most recently started run is taken.
    """
    rid = run_id if run_id is not None else latest_run_id(spark, base_dir)
    made_of = f"{_input_state(spark, base_dir)} run {rid}"
    out = out_dir or _out(spark, "ingest_run", base_dir, made_of)
    storage.claim(spark, out, made_of)
    if not storage.committed(spark, f"{out}/counters"):
        store = default_store(spark, base_dir, store_dir)
        run = tables.ingest_runs(spark, base_dir).filter(F.col("run_id") == F.lit(rid))
        store.take_in(run, *(tables.read_table(spark, base_dir, n).filter(F.col("run_id") == F.lit(rid)) for n in ("list_pages", "detail_pages")))
        _write_all(spark, apply_stored_runs(spark, _stored(spark, base_dir), store, run), out)
    counters = spark.read.schema(schemas.RUN_COUNTERS).parquet(f"{out}/counters")
    if enforce_gate and counters.filter("failed").limit(1).count() > 0:
        raise RunFailed(f"run {rid}: more than one third of attempted pages failed")
    return counters


def ingest_all_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every run in order; write final tables, quarantine and per-run counters.

    A failing run does not stop later runs: its gate result is recorded in the
    ``failed`` column of the counters.
    """
    made_of = f"{_input_state(spark, base_dir)} all runs"
    out = out_dir or _out(spark, "ingest_all_runs", base_dir, made_of)
    storage.claim(spark, out, made_of)
    if not storage.committed(spark, f"{out}/counters"):
        _write_all(spark, apply(spark, base_dir), out)
    return spark.read.schema(schemas.RUN_COUNTERS).parquet(f"{out}/counters")


def run_stats(spark, base_dir):
    """Counters of every run, each evaluated alone against the given customers table."""
    return apply(spark, base_dir, cumulative=False)["counters"]


def run_failure_gate(spark, base_dir):
    """Runs where more than one third of attempted pages failed (2 * errors > orders)."""
    matched = capture_views(spark, base_dir, parse=False).matched
    counted = matched.groupBy("run_id").agg(F.count_if(F.col("status") == "ok").alias("orders"), F.count_if(F.col("status") != "ok").alias("errors"))
    return (counted.filter(2 * F.col("errors") > F.col("orders"))
            .select("run_id", "orders", "errors", (F.col("errors") / (F.col("orders") + F.col("errors"))).alias("error_share")))


# --------------------------------------------------------- per-table merges
def current_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Stored tables after every capture run (not written)."""
    return apply(spark, base_dir)


def _page_batch_seq(v: CaptureViews) -> DataFrame:
    return v.pages.join(v.runs.select("run_id", "started_at"), "run_id")


def upsert_order_uuid(spark, base_dir):
    from orderlake.operators import merges
    v = capture_views(spark, base_dir)
    batch = ingest.order_stub_batch(v.pages, v.runs)
    return merges.upsert_order_uuid(tables.stored_orders(spark, base_dir), batch,
                                    ("started_at", "run_id", "discovery_rank"))


PAGE_INPUTS = ("ingest_runs", "list_pages", "detail_pages")


def _inputs(base_dir: str, *names: str) -> list[str]:
    return [tables.table_path(base_dir, n) for n in names]


def current_items_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items with every capture run merged, materialised once per set of input files."""
    return storage.derived_table(
        spark, "current_items", _inputs(base_dir, *PAGE_INPUTS, "stored_items"),
        lambda: merged_items(spark, base_dir))


def current_customers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with every captured contact merged (no known-customer filter)."""
    return storage.derived_table(
        spark, "current_customers", _inputs(base_dir, *PAGE_INPUTS, "stored_customers"),
        lambda: merged_customers(spark, base_dir))


def upsert_customers(spark, base_dir):
    return current_customers_table(spark, base_dir)


def upsert_order_items(spark, base_dir):
    return current_items_table(spark, base_dir)


def merged_customers(spark, base_dir):
    from orderlake.operators import merges
    v = capture_views(spark, base_dir)
    batch = _page_batch_seq(v).select("customer_id", "customer_name", "email", "phone",
                                      F.col("started_at").alias("run_ts"), "started_at",
                                      "run_id", "discovery_rank")
    return merges.upsert_customers(tables.stored_customers(spark, base_dir), batch,
                                   ("started_at", "run_id", "discovery_rank"))


def merged_items(spark, base_dir):
    from orderlake.operators import merges
    v = capture_views(spark, base_dir)
    return merges.upsert_order_items(tables.stored_items(spark, base_dir),
                                     ingest.item_batch(v.pages, v.runs),
                                     ("started_at", "run_id", "discovery_rank", "item_pos"))


def known_customers(spark, base_dir):
    return ingest.known_customers(tables.stored_customers(spark, base_dir))


def new_customers(spark, base_dir):
    v = capture_views(spark, base_dir)
    s = ingest.first_sightings(v.pages, v.runs, tables.stored_customers(spark, base_dir))
    return s.select("run_id", "customer_id", "discovery_rank", "customer_name", "phone", "email")


def extend_known_customers(spark, base_dir, run_id: int | None = None):
    """Ids a run treats as known by its end (default: the most recently started run)."""
    rid = run_id if run_id is not None else latest_run_id(spark, base_dir)
    run, lists, details = (tables.read_table(spark, base_dir, n).filter(F.col("run_id") == F.lit(rid)) for n in ("ingest_runs", "list_pages", "detail_pages"))
    store = default_store(spark, base_dir)
    store.take_in(run, lists, details)
    customers = tables.stored_customers(spark, base_dir)
    known = ingest.known_customers(customers).withColumn("k", F.lit(True))
    new = (ingest.first_sightings(store.read("pages").filter(F.col("run_id") == F.lit(rid)), run, customers)
           .select("customer_id").distinct().withColumn("n", F.lit(True)))
    return (known.join(new, "customer_id", "full_outer")
            .select("customer_id", (F.col("k").isNull() & F.col("n")).alias("newly_added")))


def main(argv: list[str] | None = None) -> int:
    """Command line: run one capture run (or all) and exit 1 when a run fails the gate.

    ``python -m orderlake.plans.ingest --base <dir> --out <dir> [--run-id N | --all]``
    """
    import argparse

    from orderlake.session import build_session

    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--base", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="shared folder for the new table versions")
    parser.add_argument("--run-id", type=int, help="the run to apply (default: latest)")
    parser.add_argument("--all", action="store_true", help="apply every run in order")
    args = parser.parse_args(argv)
    spark = build_session(app_name="orderlake-ingest")
    if args.all:
        counters = ingest_all_runs(spark, args.base, out_dir=args.out)
    else:
        counters = ingest_run(spark, args.base, run_id=args.run_id, out_dir=args.out, enforce_gate=False)
    counters.show(truncate=False)
    # The tables are already written; the gate only decides the exit status.
    return 1 if counters.filter("failed").limit(1).count() else 0


if __name__ == "__main__":
    raise SystemExit(main())
