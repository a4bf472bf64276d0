"""Typing, validating and profiling the order summary export.

The export arrives as text.  :func:`scan_order_feed` types every row with
native casts guarded by syntax checks, and sends rows whose key is missing or
whose values do not parse to a quarantine with the reasons, instead of failing
the load.  The other functions profile the export: repeated deliveries, late
files, the status history of each order and the JSON records it carries.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.functions.shipping import ensure_on_executors
from orderlake.functions.text import INTEGER_SYNTAX, parse_amount, utc_date
from orderlake.plans.staging import stage

ARRIVAL_ORDER = ["received_at", "feed_file", "line_no"]

_DATETIME_PLAIN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
_DATETIME_ISO = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?"
                 "(Z|[+-][0-9]{2}(:?[0-9]{2})?)\\z")
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"

# Reference SQL (DuckDB dialect) for the export profiles SQL states directly.
FEED_DUPLICATE_ROWS_SQL = (
    "SELECT feed_file, line_no, order_id, COUNT(*) AS copies FROM order_feed GROUP BY "
    + ", ".join(schemas.FEED_TEXT.fieldNames())
    + " HAVING COUNT(*) >= 2"
)

LATE_FEED_ROWS_SQL = """
WITH rows AS (SELECT DISTINCT feed_file, line_no, order_id, received_at FROM order_feed),
     files AS (SELECT feed_file, MIN(received_at) AS first_arrival FROM order_feed GROUP BY feed_file),
     newer AS (
       SELECT f.feed_file,
              (SELECT MIN(g.first_arrival) FROM files g WHERE g.feed_file > f.feed_file)
                AS newer_received_at
       FROM files f)
SELECT r.feed_file, r.line_no, r.order_id, r.received_at, n.newer_received_at
FROM rows r JOIN newer n USING (feed_file)
WHERE n.newer_received_at < r.received_at
"""


def _typed_datetime(c):
    plain = F.concat(c, F.lit("Z")).try_cast("timestamp")
    iso = c.try_cast("timestamp")
    return (F.when(c.rlike(_DATETIME_PLAIN), plain)
            .when(c.rlike(_DATETIME_ISO), iso))


def _one_json_value(c):
    """Whether a text is one JSON value and nothing else.

    The parser stops after the first value, so the text is also put inside an array
    and an object: only a single whole value leaves both well-formed.
    """
    return (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())


def type_feed(feed: DataFrame) -> DataFrame:
    """Typed export rows plus ``reject_reason`` (NULL for valid rows).

    Valid means: order_id present ('' is a key), and every non-NULL value
    parses -- datetimes as 'YYYY-MM-DD HH:MM:SS' (UTC) or ISO 8601 with a zone,
    real dates, integer quantities, amounts below 10^8 after rounding to cents,
    and raw_data holding one JSON value (repeated keys allowed).

    Each value is parsed once in a first projection; the checks and the reason
    read those results, so the generated code stays small.
    """
    # The stored JSON type accepts repeated object keys, so validation must too.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    money = schemas.ORDER_MONEY_COLUMNS
    parsed = feed.select(
        "*",
        _typed_datetime(F.col("order_datetime")).alias("_dt"),
        F.when(F.col("order_date").rlike(_DATE), F.col("order_date").try_cast("date")).alias("_d"),
        F.when(F.col("item_quantity").rlike(INTEGER_SYNTAX),
               F.col("item_quantity").try_cast("int")).alias("_q"),
        _one_json_value(F.col("raw_data")).alias("_json_ok"),
        *[F.struct(*parse_amount(F.col(m))).alias(f"_m_{m}") for m in money],
    )
    checks = [
        (F.col("order_id").isNull(), "order_id missing"),
        (F.col("order_datetime").isNotNull() & F.col("_dt").isNull(), "bad order_datetime"),
        (F.col("order_date").isNotNull() & F.col("_d").isNull(), "bad order_date"),
        (F.col("item_quantity").isNotNull() & F.col("_q").isNull(), "bad item_quantity"),
    ] + [(F.col(f"_m_{m}")["col2"], f"bad {m}") for m in money] + [
        (F.col("raw_data").isNotNull() & ~F.col("_json_ok"), "bad raw_data"),
    ]
    reason = F.nullif(F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in checks]),
                      F.lit(""))
    typed = {"order_datetime": F.col("_dt"), "order_date": F.col("_d"),
             "item_quantity": F.col("_q")}
    typed.update({m: F.col(f"_m_{m}")["col1"] for m in money})
    cols = [F.col(c) for c in ("feed_file", "line_no", "received_at")]
    for name, dtype in schemas.ORDER_FIELDS:
        cols.append(typed.get(name, F.col(name)).cast(dtype).alias(name))
    return parsed.select(*cols, reason.alias("reject_reason"))


def scan_order_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine rows with feed_file, line_no and reason)."""
    return split_typed(type_feed(feed))


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`scan_order_feed` of rows that :func:`type_feed` has typed."""
    valid = typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = typed.filter(F.col("reject_reason").isNotNull()).select(
        "feed_file", "line_no", F.col("reject_reason").alias("reason"))
    return valid, rejects


def feed_duplicate_rows(feed: DataFrame) -> DataFrame:
    """Groups of export rows identical in every column, delivered two or more times.

    The order's values, records and notes included, are compared by their SHA-256, so only short rows are shuffled.
    """
    place = ["feed_file", "line_no", "received_at", "order_id"]
    values = F.to_json(F.struct(*[c for c in feed.columns if c not in place]))
    return (feed.groupBy(*place, F.sha2(values, 256).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("feed_file", "line_no", "order_id", "copies"))


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows that arrived after rows of a file that sorts after their own.

    Per file only the earliest arrival matters, so the comparison runs on one
    row per file (a suffix minimum over files in name order) and is then
    joined back to the rows; no row-by-row comparison is made.
    """
    rows = feed.select("feed_file", "line_no", "order_id", "received_at").distinct()
    per_file = feed.groupBy("feed_file").agg(F.min("received_at").alias("first_arrival"))
    later = Window.orderBy(F.col("feed_file").asc()).rowsBetween(1, Window.unboundedFollowing)
    newer = per_file.select("feed_file",
                            F.min("first_arrival").over(later).alias("newer_received_at"))
    return (rows.join(newer, "feed_file")
            .filter(F.col("newer_received_at") < F.col("received_at"))
            .select("feed_file", "line_no", "order_id", "received_at", "newer_received_at"))


def _status_versions(valid: DataFrame) -> DataFrame:
    """Each change of an order's status: order_id, version, status, valid_from and ``next`` (received_at and status of the next change).

    A large share of all rows may carry one id, such as a blank one.  So changes are found
    within each day of arrivals, and across days one row per order and day is compared.
    """
    day = F.coalesce(utc_date(F.col("received_at")), F.lit("0001-01-01").cast("date"))
    in_day = Window.partitionBy("order_id", "day").orderBy(*ARRIVAL_ORDER)
    rows = valid.select("order_id", "status", *ARRIVAL_ORDER).distinct().withColumn("day", day)
    changes = (rows.withColumns({"before": F.lag("status").over(in_day), "row": F.row_number().over(in_day)})
               .filter((F.col("row") == 1) | ~F.col("status").eqNullSafe(F.col("before"))))
    state = F.struct("received_at", "status")
    changes = stage(valid.sparkSession, changes.select("order_id", "day", "status", "received_at", F.row_number().over(in_day).alias("n"),
                                                       F.lead(state).over(in_day).alias("next")))

    # A day that begins with the status the last one ended with has one change less.
    days = changes.groupBy("order_id", "day").agg(
        F.count(F.lit(1)).alias("changes"), F.max_by("status", "n").alias("last_status"),
        F.max(F.when(F.col("n") == 1, state)).alias("first"), F.max(F.when(F.col("n") == 2, state)).alias("second"))
    by_day = Window.partitionBy("order_id").orderBy("day")
    later = Window.partitionBy("order_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    repeats = (F.row_number().over(by_day) > 1) & F.col("first.status").eqNullSafe(F.lag("last_status").over(by_day))
    days = (days.withColumn("repeats", repeats.cast("int"))
            .withColumns({"earlier": F.coalesce(F.sum(F.col("changes") - F.col("repeats")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                          "following": F.last(F.when(F.col("repeats") == 1, F.col("second")).otherwise(F.col("first")), ignorenulls=True).over(later)})
            .select("order_id", "day", "repeats", "earlier", "following"))
    return (changes.join(days, ["order_id", "day"]).filter(F.col("n") > F.col("repeats"))
            .select("order_id", (F.col("earlier") + F.col("n") - F.col("repeats")).cast("int").alias("version"), "status",
                    F.col("received_at").alias("valid_from"), F.coalesce("next", "following").alias("next")))


def order_status_history(valid: DataFrame) -> DataFrame:
    """Versioned status history per order from valid export rows in arrival order."""
    return _status_versions(valid).select("order_id", "version", "status", "valid_from", F.col("next.received_at").alias("valid_to"),
                                          F.col("next").isNull().alias("is_current"))


def order_status_transitions(valid: DataFrame) -> DataFrame:
    """Counts of moves between consecutive status versions of the orders in valid export rows."""
    return (_status_versions(valid).filter(F.col("next").isNotNull())
            .groupBy(F.col("status").alias("from_status"), F.col("next.status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("order_id").alias("orders")))


# ------------------------------------------------------------------ JSON check
def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def json_profile(text: str) -> tuple[bool, bool, int | None]:
    """(valid, repeated_key, top_keys) of one JSON text per RFC 8259."""
    repeated = False

    def pairs_hook(pairs):
        nonlocal repeated
        keys = [k for k, _ in pairs]
        if len(set(keys)) != len(keys):
            repeated = True
        return {"__keys__": keys}

    try:
        value = json.loads(text, object_pairs_hook=pairs_hook, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, False, None
    top = len(set(value["__keys__"])) if isinstance(value, dict) and "__keys__" in value else None
    return True, repeated, top


_PROFILE_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("repeated_key", T.BooleanType()),
    T.StructField("top_keys", T.IntegerType()),
])


@F.pandas_udf(_PROFILE_TYPE)
def _json_profile_udf(texts: pd.Series) -> pd.DataFrame:
    out = [json_profile(t) for t in texts]
    return pd.DataFrame({
        "valid": pd.array([o[0] for o in out], dtype="boolean"),
        "repeated_key": pd.array([o[1] for o in out], dtype="boolean"),
        "top_keys": pd.array([o[2] for o in out], dtype="Int32"),
    })


def validate_raw_json(feed: DataFrame) -> DataFrame:
    """Validity, repeated keys and top-level key count of each row's JSON record.

    Validity and key counting need the object structure with duplicate keys
    kept, which Spark's JSON readers collapse, so this report uses an
    Arrow-batched pandas UDF around the standard ``json`` parser.
    """
    ensure_on_executors(feed.sparkSession)
    rows = (feed.filter(F.col("raw_data").isNotNull())
            .select("feed_file", "line_no", "raw_data")
            .dropDuplicates(["feed_file", "line_no"]))
    prof = _json_profile_udf(F.col("raw_data"))
    return rows.select("feed_file", "line_no", prof.alias("p")).select(
        "feed_file", "line_no", "p.valid", "p.repeated_key", "p.top_keys")
