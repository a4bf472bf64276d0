"""Loading exports delivered as CSV files.  All orders and files here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderlake import schemas
from orderlake.plans import feed
from orderlake.sources.exports import REQUIRED_COLUMNS, csv_records


def test_records_keep_quoted_text_and_lines():
    text = 'a,b\r\n"x ""y"", z","one\ntwo"\n\n,""\r\nlast,'
    assert list(csv_records(text)) == [(1, ["a", "b"]), (2, ['x "y", z', "one\ntwo"]), (5, [None, ""]), (6, ["last", None])]


def test_load_refuses_files_and_quarantines_records(spark, scratch):
    def export(rows, columns=REQUIRED_COLUMNS, end="\n"):
        return end.join([",".join(columns), *[",".join(r.get(c, "") for c in columns) for r in rows]])

    day = lambda n: dt.datetime(2026, 5, n, 12)
    good = {"order_id": "A1", "status": "Open", "store_name": '"North, ""Main"""', "gross_sales": "10.50"}
    files = [
        (2, "second.csv", day(2), "\ufeff" + export([{"order_id": "A1", "status": "Complete", "gross_sales": "99"}], end="\r\n")),
        (1, "first.csv", day(1), export([good, {"order_id": "A2", "gross_sales": "ten"}, {"store_name": "no id"}]) + "\n\nA3,too,short\n"),
        (3, "no_status.csv", day(3), export([{"order_id": "S1"}], [c for c in REQUIRED_COLUMNS if c != "status"])),
        (4, "empty.csv", day(4), None),
        (10, "extra.csv", day(2), export([{"order_id": "A4", "raw_data": '"{""k"": ""v, w""}"', "till": "7"}], ["till", "raw_data", *reversed(REQUIRED_COLUMNS)])),
    ]
    spark.createDataFrame(files, schemas.EXPORT_FILES).write.parquet(f"{scratch}/export_files.parquet")
    stored = {c: None for c in schemas.ORDERS.fieldNames()} | {"order_id": "S1", "status": "Kept", "synced_at": day(1)}
    spark.createDataFrame([stored], schemas.ORDERS).write.parquet(f"{scratch}/stored_orders.parquet")

    orders = {r["order_id"]: r for r in feed.load_order_feed_csv(spark, scratch, f"{scratch}/out").collect()}
    assert set(orders) == {"S1", "A1", "A4"}
    assert (orders["S1"]["status"], orders["S1"]["synced_at"]) == ("Kept", day(1))
    assert (orders["A1"]["status"], str(orders["A1"]["gross_sales"]), orders["A1"]["store_name"]) == ("Complete", "99.00", 'North, "Main"')
    assert (orders["A4"]["raw_data"], orders["A4"]["synced_at"]) == ('{"k": "v, w"}', day(4))

    refused = {r["file_name"]: r["missing_columns"] for r in spark.read.parquet(f"{scratch}/out/refused").collect()}
    assert refused == {"no_status.csv": "status", "empty.csv": ", ".join(REQUIRED_COLUMNS)}
    rejected = {(r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert rejected == {("first.csv", 3, "bad gross_sales"), ("first.csv", 4, "order_id missing"), ("first.csv", 6, "3 fields, not 19")}
