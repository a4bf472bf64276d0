"""Keyed merges (upserts) of batches into the stored tables.

A merge has the effect of applying the batch rows one by one in arrival order
(``seq``), as a database upsert per row would, but runs set-based:

1. fold the batch by key in ``seq`` order -- columns frozen at insert come from
   the first row, overwritten columns from the last, coalesced columns from the
   last non-NULL value (``min_by`` / ``max_by``, partial aggregation included);
2. full outer join the fold with the target rows whose key the batch touches
   and pick every column by which side is present; untouched target rows pass
   through unchanged (see :func:`split_by_keys`).

A blanket ``coalesce`` would be wrong: it would fill frozen NULLs and ignore
overwriting NULLs.  Nothing is ever deleted.  The result is a new version of
the table, so callers write it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas

# Order columns an export row overwrites, even with NULL.
ORDER_OVERWRITE = ["status", "fulfillment_status", "fulfillment_status_reason",
                   "gross_sales", "discount_total", "raw_data"]
# Item columns a repeated item key overwrites, even with NULL.
ITEM_OVERWRITE = ["brand", "category", "unit_price", "item_total"]
CONTACT_COLUMNS = ["customer_name", "email", "phone"]


def _ts(run_ts) -> Column:
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def _last_non_null(c: str, seq: Column) -> Column:
    """Value of ``c`` on the latest row (by ``seq``) where it is not NULL."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq))


def _present(df: DataFrame, flag: str) -> DataFrame:
    return df.withColumn(flag, F.lit(True))


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with those of a key in one partition, for a fold of wide rows whose keys seldom repeat.

    Folding before the shuffle would sort every input split, which may not fit in memory, and
    leave as many rows as before.
    """
    return rows.repartition(*keys)


def split_by_keys(target: DataFrame, fold: DataFrame, keys: list[str]):
    """(rows of ``target`` whose key is in the batch, all other rows).

    Only the touched rows take part in the full outer join.  The untouched
    rows -- nearly all of a large table -- pass through an anti join against
    the batch keys, which AQE runs map-side (broadcast) when the key set is
    small, so merging a small batch does not shuffle the whole table.
    """
    k = fold.select(*keys)
    return target.join(k, keys, "left_semi"), target.join(k, keys, "left_anti")



ORDER_FROZEN = [c for c in schemas.ORDER_COLUMNS
                if c not in ORDER_OVERWRITE and c not in ("order_id", "order_uuid")]


def fold_orders(batch: DataFrame,
                seq_cols=("received_at", "feed_file", "line_no")) -> DataFrame:
    """Per order_id: the first row's frozen columns, the last row's overwritten
    columns and the last non-NULL UUID, each tagged with its arrival key.

    Because every part is a min or max of a struct that starts with the
    arrival key, folds of separate batches combine with :func:`combine_order_folds`
    into the fold of all their rows -- which lets a stream keep per-order state.
    """
    seq = F.struct(*[F.col(c) for c in seq_cols]).alias("seq")
    return (gathered(batch.filter(F.col("order_id").isNotNull()), "order_id")
            .groupBy("order_id")
            .agg(F.min(F.struct(seq, *ORDER_FROZEN)).alias("first"),
                 F.max(F.struct(seq, *ORDER_OVERWRITE)).alias("last"),
                 F.max(F.when(F.col("order_uuid").isNotNull(),
                              F.struct(seq, F.col("order_uuid").alias("uuid"))))
                 .alias("last_uuid")))


def fold_order_events(exports: DataFrame, stubs: DataFrame) -> DataFrame:
    """Per order_id, what export rows and page stubs leave when they are applied in time order.

    ``exports`` are typed export rows, ``stubs`` have ``order_id``, ``order_uuid``,
    ``started_at``, ``run_id`` and ``discovery_rank``; those missing an id are ignored.  At
    equal times export rows come first.  The first event decides the frozen
    columns: after a stub they stay NULL.  The result is for :func:`apply_order_fold`.
    """
    zero, number = F.lit(0).cast("long"), lambda c: F.col(c).cast("long")
    rows = exports.filter(F.col("order_id").isNotNull()).select(
        F.struct(F.col("received_at").alias("at"), F.lit(0).alias("kind"), F.col("feed_file").alias("file"),
                 number("line_no").alias("place"), zero.alias("rank")).alias("seq"),
        "order_id", "order_uuid", *ORDER_FROZEN, *ORDER_OVERWRITE)
    pages = stubs.filter((F.length("order_id") > 0) & (F.length("order_uuid") > 0)).select(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("kind"), F.lit("").alias("file"),
                 number("run_id").alias("place"), number("discovery_rank").alias("rank")).alias("seq"),
        "order_id", "order_uuid")
    events = rows.unionByName(pages, allowMissingColumns=True)
    return (gathered(events, "order_id").groupBy("order_id")
            .agg(F.min(F.struct("seq", *ORDER_FROZEN)).alias("first"),
                 F.max(F.when(F.col("seq.kind") == 0, F.struct("seq", *ORDER_OVERWRITE))).alias("last"),
                 F.max(F.when(F.col("order_uuid").isNotNull(), F.struct("seq", F.col("order_uuid").alias("uuid"))))
                 .alias("last_uuid")))


def combine_order_folds(*folds: DataFrame) -> DataFrame:
    """The fold of the union of the rows behind ``folds``."""
    rows = folds[0]
    for f in folds[1:]:
        rows = rows.unionByName(f)
    return gathered(rows, "order_id").groupBy("order_id").agg(F.min("first").alias("first"),
                                        F.max("last").alias("last"),
                                        F.max("last_uuid").alias("last_uuid"))


def apply_order_fold(target: DataFrame, fold: DataFrame, run_ts=None) -> DataFrame:
    """The orders table after the rows behind ``fold`` were applied one by one.

    ``run_ts`` is when they were applied.  Without it each event was applied at its own
    time (see :func:`fold_order_events`): ``synced_at`` is that of the last export row, and
    of the first stub where a stub alone made the order.
    """
    touched, untouched = split_by_keys(target, fold, ["order_id"])
    t = _present(touched, "_in_t").alias("t")
    b = _present(fold, "_in_b").alias("b")
    joined = t.join(b, F.col("t.order_id") == F.col("b.order_id"), "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    exported = F.col("b.last").isNotNull()
    out = []
    for c in schemas.ORDER_COLUMNS:
        if c == "order_id":
            col = F.coalesce(F.col("t.order_id"), F.col("b.order_id"))
        elif c == "order_uuid":
            col = F.when(in_b, F.coalesce(F.col("b.last_uuid.uuid"), F.col("t.order_uuid"))) \
                   .otherwise(F.col("t.order_uuid"))
        elif c in ORDER_OVERWRITE:
            col = F.when(exported, F.col(f"b.last.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            col = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.first.{c}"))
        out.append(col.alias(c))
    if run_ts is None:
        synced = F.when(exported, F.col("b.last.seq.at")).otherwise(F.coalesce("t.synced_at", "b.first.seq.at"))
    else:
        synced = F.when(in_b, _ts(run_ts)).otherwise(F.col("t.synced_at"))
    out.append(synced.alias("synced_at"))
    return joined.select(*out).unionByName(untouched.select(*schemas.ORDERS.fieldNames()))


def upsert_orders(target: DataFrame, batch: DataFrame, run_ts,
                  seq_cols=("received_at", "feed_file", "line_no")) -> DataFrame:
    """Merge typed export rows into the orders table by ``order_id``.

    New key: the first row inserts every column.  Existing key (or later rows of
    a new key): the six status-like columns take the row's values even when
    NULL, ``order_uuid`` takes the row's value unless NULL, every other column
    is kept, and ``synced_at`` becomes ``run_ts``.
    """
    return apply_order_fold(target, fold_orders(batch, seq_cols), _ts(run_ts))


def upsert_order_uuid(target: DataFrame, batch: DataFrame,
                      seq_cols=("seq",), run_ts_col: str = "run_ts") -> DataFrame:
    """Record page UUIDs: insert stubs for new order ids, overwrite the UUID of known ones.

    ``batch`` has ``order_id``, ``order_uuid``, ``run_ts`` and the ``seq``
    columns; rows missing either id (NULL or '') are ignored.  An existing
    order keeps every other column, ``synced_at`` included; a stub takes the
    ``run_ts`` of the row that inserted it.
    """
    seq = F.struct(*[F.col(c) for c in seq_cols])
    fold = (batch.filter((F.length("order_id") > 0) & (F.length("order_uuid") > 0))
            .groupBy("order_id")
            .agg(F.max_by("order_uuid", seq).alias("last_uuid"),
                 F.min_by(run_ts_col, seq).alias("first_ts")))
    touched, untouched = split_by_keys(target, fold, ["order_id"])
    t = _present(touched, "_in_t").alias("t")
    b = _present(fold, "_in_b").alias("b")
    joined = t.join(b, F.col("t.order_id") == F.col("b.order_id"), "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    out = []
    for name, dtype in schemas.ORDER_FIELDS:
        if name == "order_id":
            col = F.coalesce(F.col("t.order_id"), F.col("b.order_id"))
        elif name == "order_uuid":
            col = F.when(in_b, F.col("b.last_uuid")).otherwise(F.col("t.order_uuid"))
        else:
            col = F.col(f"t.{name}")
        out.append(col.cast(dtype).alias(name))
    out.append(F.when(in_t, F.col("t.synced_at")).otherwise(F.col("b.first_ts")).alias("synced_at"))
    return joined.select(*out).unionByName(untouched.select(*schemas.ORDERS.fieldNames()))


def upsert_customers(target: DataFrame, batch: DataFrame,
                     seq_cols=("seq",), run_ts_col: str = "run_ts") -> DataFrame:
    """Merge captured contacts by ``customer_id``; a NULL never erases a stored value.

    Rows without an id (NULL or '') are ignored.  '' is a value and overwrites.
    ``synced_at`` is the ``run_ts`` of the key's last batch row.
    """
    seq = F.struct(*[F.col(c) for c in seq_cols])
    fold = (batch.filter(F.length("customer_id") > 0)
            .groupBy("customer_id")
            .agg(*[_last_non_null(c, seq).alias(c) for c in CONTACT_COLUMNS],
                 F.max_by(run_ts_col, seq).alias("last_ts")))
    touched, untouched = split_by_keys(target, fold, ["customer_id"])
    t = _present(touched, "_in_t").alias("t")
    b = _present(fold, "_in_b").alias("b")
    joined = t.join(b, F.col("t.customer_id") == F.col("b.customer_id"), "full_outer")
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    out = [F.coalesce(F.col("t.customer_id"), F.col("b.customer_id")).alias("customer_id")]
    for c in CONTACT_COLUMNS:
        out.append(F.when(in_b, F.coalesce(F.col(f"b.{c}"), F.col(f"t.{c}")))
                   .otherwise(F.col(f"t.{c}")).alias(c))
    out.append(F.when(in_b, F.col("b.last_ts")).otherwise(F.col("t.synced_at")).alias("synced_at"))
    return joined.select(*out).unionByName(untouched.select(*schemas.CUSTOMER_COLUMNS))


ITEM_KEY = ["order_uuid", "product_name", "qty"]


def _complete_key() -> Column:
    return F.col("order_uuid").isNotNull() & F.col("product_name").isNotNull() \
        & F.col("qty").isNotNull()


def upsert_order_items(target: DataFrame, batch: DataFrame,
                       seq_cols=("seq",), run_ts_col: str = "run_ts") -> DataFrame:
    """Merge line items on (order_uuid, product_name, qty) with plain equality.

    A batch row whose key is already present overwrites brand, category,
    unit_price and item_total (even with NULL) and keeps order_id and weight;
    other rows are added.  A key with a NULL part never matches, so such rows
    are always added and stored ones stay as they are.  Quantities are never
    summed: a changed qty is a new key.
    """
    seq = F.struct(*[F.col(c) for c in seq_cols])
    keyed = batch.filter(_complete_key())
    fold = (gathered(keyed, *ITEM_KEY).groupBy(*ITEM_KEY)
            .agg(F.min_by(F.struct("order_id", "weight"), seq).alias("first"),
                 F.max_by(F.struct(*ITEM_OVERWRITE, F.col(run_ts_col).alias("ts")), seq)
                 .alias("last")))
    touched, untouched = split_by_keys(target.filter(_complete_key()), fold, ITEM_KEY)
    t = _present(touched, "_in_t").alias("t")
    b = _present(fold, "_in_b").alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in ITEM_KEY]
    joined = t.join(b, cond[0] & cond[1] & cond[2], "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    out = []
    for c in schemas.ITEM_COLUMNS:
        if c in ITEM_KEY:
            col = F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}"))
        elif c in ("order_id", "weight"):
            col = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.first.{c}"))
        elif c in ITEM_OVERWRITE:
            col = F.when(in_b, F.col(f"b.last.{c}")).otherwise(F.col(f"t.{c}"))
        else:  # synced_at
            col = F.when(in_b, F.col("b.last.ts")).otherwise(F.col("t.synced_at"))
        out.append(col.alias(c))
    merged = joined.select(*out)
    loose_target = target.filter(~_complete_key()).select(*schemas.ITEM_COLUMNS)
    loose_batch = batch.filter(~_complete_key()).select(
        *[c for c in schemas.ITEM_COLUMNS if c != "synced_at"],
        F.col(run_ts_col).alias("synced_at"))
    return (merged.unionByName(untouched.select(*schemas.ITEM_COLUMNS))
            .unionByName(loose_target).unionByName(loose_batch))
