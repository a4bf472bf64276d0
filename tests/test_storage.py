"""Derived tables: built once per set of input files, rebuilt when an input changes."""

from __future__ import annotations

import os
import time

from orderlake.plans.staging import SHUFFLE_CLEANUP, stage
from orderlake.sources import storage


def test_derived_table_reuse_and_rebuild(spark, scratch):
    src = os.path.join(scratch, "input.parquet")
    spark.range(5).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).selectExpr("id * 2 AS v")

    first = storage.derived_table(spark, "doubled", [src], build)
    again = storage.derived_table(spark, "doubled", [src], build)
    assert sorted(r.v for r in first.collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.v for r in again.collect()) == [0, 2, 4, 6, 8]
    assert len(calls) == 1
    spark.range(3).write.mode("append").parquet(src)  # the input gains files
    changed = storage.derived_table(spark, "doubled", [src], build)
    assert len(calls) == 2
    assert sorted(r.v for r in changed.collect()) == [0, 0, 2, 2, 4, 4, 6, 8]


def test_staged_results_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: set(disk.getAllFiles().mkString("\n").split("\n"))
    before, setting = held(), spark.conf.get(SHUFFLE_CLEANUP, None)
    staged = stage(spark, spark.range(0, 1000, 1, 4).repartition(7, "id"))
    until = time.monotonic() + 20
    while (left := {f for f in held() - before if "shuffle_" in f and f.endswith(".data")}) and time.monotonic() < until:
        time.sleep(0.2)  # Spark removes them shortly after the query
    assert not left
    assert staged.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
