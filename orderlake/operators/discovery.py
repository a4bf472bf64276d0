"""Discovery of order pages from captured list pages, capping and page matching.

A capture run clicks through order list pages newest-first; every order link
names a page UUID.  These functions turn the list pages into each run's
ordered, distinct, capped UUID work list and match it to the captured detail
pages.  Order is carried as data -- (page_num, link_pos) and a discovery rank --
so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import html_facts
from orderlake.functions.shipping import ensure_on_executors
from orderlake.functions.spreading import spread_pages
from orderlake.functions.text import ORDER_UUID_PATTERN, utc_date

#: Orders that a task holds against the windows of all runs.
ORDERS_PER_TASK = 20_000

LINK_SCHEMA = "page_id long, run_id long, page_num int, hrefs array<string>"

# Reference SQL (DuckDB dialect) for the capture profiles SQL states directly.
RECAPTURE_COUNTS_SQL = """
SELECT order_uuid, COUNT(DISTINCT run_id) AS runs, COUNT(DISTINCT capture_id) AS captures,
       MIN(captured_at) AS first_captured, MAX(captured_at) AS last_captured
FROM detail_pages
WHERE html IS NOT NULL
GROUP BY order_uuid
HAVING COUNT(DISTINCT run_id) >= 2
"""


def extract_order_links(list_pages: DataFrame) -> DataFrame:
    """Every order link of every list page, numbered in document order.

    Pages are parsed once, in an Arrow-batched Python task; the
    links come back as an array that is exploded with its position.
    """
    ensure_on_executors(list_pages.sparkSession)
    keep = ["page_id", "run_id", "page_num"]
    pages = spread_pages(list_pages.select(*keep, "html"), "page_id").filter(F.col("html").isNotNull())
    parsed = pages.mapInArrow(lambda it: html_facts.link_batches(it, keep), LINK_SCHEMA)
    return parsed.select(
        "run_id", "page_id", "page_num",
        F.posexplode("hrefs").alias("pos", "href"),
    ).select("run_id", "page_id", "page_num",
             (F.col("pos") + 1).cast("int").alias("link_pos"), "href")


def distinct_order_uuids(links: DataFrame) -> DataFrame:
    """Each run's distinct order UUIDs with the rank of their first sighting.

    The rank is computed without sorting a whole run in one task: per page,
    the number of new UUIDs; per run, a running sum over its pages (one row per
    page); within a page, the link position.
    """
    uuids = (links.select("run_id", "page_num", "link_pos",
                          F.regexp_extract("href", ORDER_UUID_PATTERN, 1).alias("order_uuid"))
             .filter(F.col("order_uuid") != ""))
    firsts = (uuids.groupBy("run_id", "order_uuid")
              .agg(F.min(F.struct("page_num", "link_pos")).alias("f"))
              .select("run_id", "order_uuid", F.col("f.page_num").alias("first_page"),
                      F.col("f.link_pos").alias("first_pos")))
    per_page = firsts.groupBy("run_id", "first_page").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("run_id").orderBy("first_page") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select("run_id", "first_page",
                              F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_page = Window.partitionBy("run_id", "first_page").orderBy("first_pos")
    return (firsts.withColumn("in_page", F.row_number().over(in_page))
            .join(offsets, ["run_id", "first_page"])
            .select("run_id", "order_uuid", "first_page", "first_pos",
                    (F.col("offset") + F.col("in_page")).cast("long").alias("discovery_rank")))


def resolve_date_window(runs: DataFrame) -> DataFrame:
    """Each run's inclusive date window, day count and order cap.

    Both bounds set: those month/day/year dates.  Otherwise (a lone bound is
    ignored) the ``days_back`` days (default 7) ending the day before the run's
    UTC date.  Cap: ``max_orders``, else 5000 above 7 days, else 1000.
    """
    as_of = utc_date(F.col("started_at"))
    both = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    start_b = F.try_to_date(F.col("start_date"), "M/d/yyyy")
    end_b = F.try_to_date(F.col("end_date"), "M/d/yyyy")
    n = F.coalesce(F.col("days_back"), F.lit(7))
    w_start = F.when(both, start_b).otherwise(F.date_sub(as_of, n))
    w_end = F.when(both, end_b).otherwise(F.date_sub(as_of, 1))
    days = F.when(both, F.datediff(end_b, start_b) + 1).otherwise(n).cast("int")
    cap = F.coalesce(F.col("max_orders"), F.when(days > 7, 5000).otherwise(1000)).cast("int")
    return runs.select(
        "run_id", w_start.alias("window_start"), w_end.alias("window_end"),
        days.alias("days"), cap.alias("cap"),
        F.date_format(w_start, "MM/dd/yyyy").alias("start_text"),
        F.date_format(w_end, "MM/dd/yyyy").alias("end_text"))


def cap_orders(uuids: DataFrame, windows: DataFrame) -> DataFrame:
    """The first ``cap`` distinct UUIDs of each run in discovery order."""
    return (uuids.join(windows.select("run_id", "cap"), "run_id")
            .filter(F.col("discovery_rank") <= F.col("cap"))
            .select("run_id", "order_uuid", "discovery_rank"))


def page_link_counts(list_pages: DataFrame, uuids: DataFrame, windows: DataFrame) -> DataFrame:
    """New UUIDs per list page and the running total, up to the page reaching the cap."""
    pages = list_pages.select("run_id", "page_num").distinct()
    new = uuids.groupBy("run_id", F.col("first_page").alias("page_num")) \
        .agg(F.count(F.lit(1)).alias("new_uuids"))
    w = Window.partitionBy("run_id").orderBy("page_num") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (pages.join(new, ["run_id", "page_num"], "left")
               .withColumn("new_uuids", F.coalesce("new_uuids", F.lit(0)).cast("long"))
               .withColumn("running_total", F.sum("new_uuids").over(w).cast("long"))
               .withColumn("page", F.row_number().over(Window.partitionBy("run_id").orderBy("page_num")))
               .join(windows.select("run_id", "cap"), "run_id"))
    # The first page is opened whatever the cap, later ones only while it isn't reached.
    return (counted.filter((F.col("page") == 1) | (F.col("running_total") - F.col("new_uuids") < F.col("cap")))
            .select("run_id", "page_num", "new_uuids", "running_total"))


def light_pages(detail_pages: DataFrame) -> DataFrame:
    """Detail pages without their body: ids, capture time and whether the page loaded."""
    return detail_pages.select("run_id", "order_uuid", "capture_id", "captured_at",
                               F.col("html").isNotNull().alias("loaded"))


def choose_captures(light: DataFrame) -> DataFrame:
    """Per (run_id, order_uuid) the capture that counts: latest captured_at, then capture_id.

    Only light rows are shuffled (see :func:`light_pages`).  Identical
    re-delivered rows collapse in the aggregation.
    """
    return (light.groupBy("run_id", "order_uuid")
            .agg(F.max_by(F.struct("capture_id", "captured_at", "loaded"),
                          F.struct("captured_at", "capture_id")).alias("c"))
            .select("run_id", "order_uuid", "c.capture_id", "c.captured_at", "c.loaded"))


def match_detail_pages(capped: DataFrame, light: DataFrame) -> DataFrame:
    """The captured page of every capped UUID, with status 'ok', 'missing' or 'failed'.

    ``light`` is :func:`light_pages` of the detail pages.
    """
    chosen = choose_captures(light)
    status = (F.when(F.col("capture_id").isNull(), "missing")
              .when(~F.col("loaded"), "failed").otherwise("ok"))
    return (capped.join(chosen, ["run_id", "order_uuid"], "left")
            .select("run_id", "order_uuid", "discovery_rank", "capture_id",
                    status.alias("status"), "captured_at"))


def quarantine_failed_pages(matched: DataFrame, parsed_pages: DataFrame | None = None) -> DataFrame:
    """Capped pages never captured or failed to load; they produce nothing downstream.

    With ``parsed_pages``, loaded pages that could not be parsed are set aside too.
    """
    reason = F.col("status")
    if parsed_pages is not None:
        parsed = parsed_pages.select("run_id", "order_uuid", F.lit(True).alias("_parsed"))
        matched = matched.join(parsed, ["run_id", "order_uuid"], "left")
        reason = F.when((F.col("status") == "ok") & F.col("_parsed").isNull(), "unparsable").otherwise(reason)
    return (matched.withColumn("reason", reason).filter(F.col("reason") != "ok")
            .select("run_id", "order_uuid", "capture_id", "reason", "captured_at"))


def recapture_worklist(runs: DataFrame, uuids: DataFrame, matched: DataFrame) -> DataFrame:
    """Order pages that some run listed but no run read, with the reason and the latest run that listed them.

    The reason is that of the latest attempt, or 'over cap' where every run's cap left the page out.
    """
    when = F.struct("started_at", "run_id")
    started = runs.select("run_id", "started_at")
    listed = uuids.join(started, "run_id").groupBy("order_uuid").agg(F.max(when).alias("last_run"))
    tried = (matched.join(started, "run_id").groupBy("order_uuid")
             .agg(F.count(F.lit(1)).alias("attempts"), F.max_by("status", when).alias("reason"), F.count_if(F.col("status") == "ok").alias("read")))
    return (listed.join(tried, "order_uuid", "left").filter(F.coalesce("read", F.lit(0)) == 0)
            .select("order_uuid", F.coalesce("reason", F.lit("over cap")).alias("reason"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), F.col("last_run.run_id").alias("last_run_id")))


def order_page_links(orders: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """(order_uuid, order_id): which page UUIDs belong to which orders, by the stored order or by a page that shows its number."""
    return (orders.select("order_uuid", "order_id").unionByName(parsed_pages.select("order_uuid", "order_id"))
            .filter(F.col("order_uuid").isNotNull() & F.col("order_id").isNotNull()).distinct())


def window_leakage(orders: DataFrame, parsed_pages: DataFrame, capped: DataFrame, windows: DataFrame) -> DataFrame:
    """Capped UUIDs whose order was placed outside the run's date window, which the site should have filtered out."""
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (capped.select("run_id", "order_uuid").distinct().join(order_page_links(orders, parsed_pages), "order_uuid").join(dated, "order_id")
            .join(windows.select("run_id", "window_start", "window_end"), "run_id")
            .filter((F.col("order_date") < F.col("window_start")) | (F.col("order_date") > F.col("window_end")))
            .select("run_id", "order_uuid", "order_id", "order_date", "window_start", "window_end"))


def with_reaching_runs(orders: DataFrame, parsed_pages: DataFrame, capped: DataFrame) -> DataFrame:
    """``orders`` with ``reached_by``, the runs whose capped UUIDs reached the order; NULL if none did.

    UUIDs and orders are many to many: an order has the UUID it was stored with and those of
    all pages that show its number.
    """
    known = order_page_links(orders, parsed_pages)
    reached = capped.select("run_id", "order_uuid").join(known, "order_uuid").groupBy("order_id").agg(F.collect_set("run_id").alias("reached_by"))
    # An order lies in the windows of many runs, so few orders already make a task's work.
    return spread_pages(orders, "order_id", ORDERS_PER_TASK).join(reached, "order_id", "left")


def orders_missing_pages(in_window: DataFrame, capped: DataFrame, windows: DataFrame) -> DataFrame:
    """Orders inside a run's window that none of its capped UUIDs reached.

    ``in_window`` has a row for each run and order in its window, with the order's ``reached_by``.  These
    rows far outnumber the orders, as windows overlap, so they are told apart without a shuffle.
    ``at_cap`` says that the run's cap may have cut the order off.
    """
    sizes = capped.groupBy("run_id").agg(F.count(F.lit(1)).alias("capped"))
    full = windows.join(sizes, "run_id", "left").select("run_id", (F.coalesce("capped", F.lit(0)) == F.col("cap")).alias("at_cap"))
    missed = F.col("reached_by").isNull() | ~F.array_contains("reached_by", F.col("run_id"))
    return (in_window.filter(missed).join(full.hint("broadcast"), "run_id")
            .select("run_id", "order_id", "order_date", "at_cap"))


def capture_coverage(runs: DataFrame, list_pages: DataFrame, uuids: DataFrame,
                     capped: DataFrame, matched: DataFrame,
                     detail_pages: DataFrame) -> DataFrame:
    """Per run: list pages, listed, capped, ok/missing/failed, unlisted and re-delivered pages."""
    lp = list_pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("list_pages"))
    listed = uuids.groupBy("run_id").agg(F.count(F.lit(1)).alias("listed"))
    capn = capped.groupBy("run_id").agg(F.count(F.lit(1)).alias("capped"))
    st = matched.groupBy("run_id").agg(
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "missing").alias("missing"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    dp = detail_pages.select("run_id", "order_uuid", "capture_id")
    redelivered = dp.groupBy("run_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("capture_id"))
        .alias("redelivered"))
    unlisted = (dp.select("run_id", "order_uuid").distinct()
                .join(capped.select("run_id", "order_uuid"), ["run_id", "order_uuid"], "left_anti")
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("unlisted")))
    out = runs.select("run_id")
    for part in (lp, listed, capn, st, unlisted, redelivered):
        out = out.join(part, "run_id", "left")
    cols = ["list_pages", "listed", "capped", "ok", "missing", "failed", "unlisted", "redelivered"]
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in cols])


def recapture_counts(detail_pages: DataFrame) -> DataFrame:
    """Order pages captured by two or more runs, with counts and first/last capture time."""
    loaded = detail_pages.filter(F.col("html").isNotNull()) \
        .select("order_uuid", "run_id", "capture_id", "captured_at")
    return (loaded.groupBy("order_uuid")
            .agg(F.count_distinct("run_id").alias("runs"),
                 F.count_distinct("capture_id").alias("captures"),
                 F.min("captured_at").alias("first_captured"),
                 F.max("captured_at").alias("last_captured"))
            .filter(F.col("runs") >= 2))


def window_coverage_gaps(windows: DataFrame) -> DataFrame:
    """Maximal stretches of days inside the overall span that no run window covers.

    Windows are merged as intervals (sorted by start, with the running maximum
    end of earlier windows), so the work is one row per run, not one per day.
    """
    spans = windows.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()) \
        .filter(F.col("window_end") >= F.col("window_start"))
    w = Window.orderBy("window_start", "window_end", "run_id")
    prior_end = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = (spans.select("window_start", prior_end.alias("prior_end"))
            .filter(F.col("prior_end").isNotNull()
                    & (F.col("window_start") > F.date_add(F.col("prior_end"), 1))))
    return gaps.select(F.date_add("prior_end", 1).alias("gap_start"),
                       F.date_sub("window_start", 1).alias("gap_end")) \
        .withColumn("days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
