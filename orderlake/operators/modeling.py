"""Forecasting and segmentation built on the sales tables.

Both run entirely as Spark jobs: the forecast is a seasonal (weekday) average
over each store's history, recent weeks weighing more, and segments come from Spark ML k-means on
recency, frequency, spend and product-mix features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.analytics import daily_store_gross, null_safe_eq
from orderlake.operators.reports import complete_orders
from orderlake.plans.staging import stage


def store_revenue_forecast(orders: DataFrame, horizon_days: int = 28,
                           half_life_weeks: float = 8.0) -> DataFrame:
    """Forecast each store's daily completed gross for ``horizon_days`` after its last day.

    For each weekday, the forecast is the weighted mean daily gross of that weekday
    over the store's whole history, days without orders counting as 0.  A day's
    weight halves every ``half_life_weeks`` weeks before the last day.  Weekdays that the
    history doesn't reach get the store's mean over all days.
    """
    daily = daily_store_gross(orders)
    spans = daily.groupBy("store_name").agg(F.min("order_date").alias("lo"),
                                            F.max("order_date").alias("hi"))
    days = spans.select("store_name", "hi",
                        F.explode(F.sequence("lo", "hi")).alias("order_date"))
    d = daily.select(F.col("store_name").alias("_s"), F.col("order_date").alias("_d"), "day_gross")
    filled = (days.join(d, null_safe_eq(days, d, [("store_name", "_s"), ("order_date", "_d")]),
                        "left")
              .select("store_name", "hi", F.dayofweek("order_date").alias("dow"),
                      F.coalesce(F.col("day_gross").cast("double"), F.lit(0.0)).alias("g"),
                      F.pow(F.lit(0.5), F.datediff("hi", "order_date") / (7 * half_life_weeks)).alias("w")))
    profile = filled.groupBy("store_name", "dow").agg(
        (F.sum(F.col("g") * F.col("w")) / F.sum("w")).alias("forecast_gross"), F.count(F.lit(1)).alias("basis_days"))
    means = filled.groupBy(F.col("store_name").alias("_m")).agg((F.sum(F.col("g") * F.col("w")) / F.sum("w")).alias("store_mean"))
    future = spans.select(
        "store_name", F.posexplode(F.sequence(F.date_add("hi", 1),
                                              F.date_add("hi", horizon_days)))
        .alias("h", "forecast_date"))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    p = profile.select(F.col("store_name").alias("_s"), F.col("dow").alias("_w"),
                       "forecast_gross", "basis_days")
    future = future.join(means, F.col("store_name").eqNullSafe(F.col("_m")), "left")
    return (future.join(p, null_safe_eq(future, p, [("store_name", "_s"), ("dow", "_w")]), "left")
            .select("store_name", "forecast_date", (F.col("h") + 1).cast("int").alias("horizon"),
                    F.coalesce("forecast_gross", "store_mean").alias("forecast_gross"),
                    F.coalesce("basis_days", F.lit(0)).cast("int").alias("basis_days")))


def customer_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency, spend and product mix per customer over completed orders."""
    done = complete_orders(orders).filter(F.length("customer_id") > 0)
    first_day, last_day = done.agg(F.min("order_date"), F.max("order_date")).first()
    rfm = done.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("gross_sales"), F.lit(0)).cast("double").alias("monetary"))
    if last_day is not None:
        rfm = rfm.withColumn("recency_days",
                             F.datediff(F.lit(last_day), F.col("last_order")).cast("double"))
    else:
        rfm = rfm.withColumn("recency_days", F.lit(None).cast("double"))
    # Product mix per customer: orders -> items is pre-aggregated per order first.
    per_order = (items.filter(F.col("order_id").isNotNull())
                 .groupBy("order_id", "category").agg(F.sum("qty").alias("u")))
    cust_cat = (done.select("order_id", "customer_id").join(per_order, "order_id")
                .groupBy("customer_id", "category").agg(F.sum("u").alias("u")))
    mix = cust_cat.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("categories"),
        (F.max("u") / F.sum("u")).cast("double").alias("top_category_share"))
    # Customers without a dated order count as the least recent.
    longest = float((last_day - first_day).days) if last_day is not None else 0.0
    return (rfm.join(mix, "customer_id", "left")
            .select("customer_id", F.coalesce("recency_days", F.lit(longest)).alias("recency_days"),
                    "frequency", "monetary",
                    F.coalesce("categories", F.lit(0)).cast("int").alias("categories"),
                    F.coalesce("top_category_share", F.lit(0.0)).alias("top_category_share")))


def customer_segments(orders: DataFrame, items: DataFrame, k: int = 4,
                      seed: int = 7) -> DataFrame:
    """k-means segments of customers on standardised RFM and product-mix features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = stage(orders.sparkSession, customer_features(orders, items))  # scaling, clustering and the result all read them
    cols = ["recency_days", "frequency", "monetary", "categories", "top_category_share"]
    logged = feats.withColumn("log_monetary", F.log1p(F.greatest("monetary", F.lit(0.0)))) \
        .withColumn("log_frequency", F.log1p("frequency"))
    inputs = ["recency_days", "log_frequency", "log_monetary", "categories", "top_category_share"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(logged)
    return model.transform(logged).select("customer_id", *cols,
                                          F.col("segment").cast("int").alias("segment"))
