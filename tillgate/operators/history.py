"""What Silver said at earlier times, and sales that it holds under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import BRONZE_COLUMNS, DEFAULT_CONFIG, SILVER_COLUMNS, QualityConfig
from tillgate.functions import exprs as X
from tillgate.operators.silver import add_total_amount, cast_numerics, classify_invalid, enrich, flag_validity, newest

#: Comes before every day, as a missing one does.
_NO_DAY = -(1 << 31)


def silver_history(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every version of a sale that was ever current, with ``valid_from`` and ``valid_to``.

    A key has one version per distinct ingestion time, the best row of that time.  It
    holds from then (NULL: from the beginning) until the key's next one (NULL: still).
    Successors are looked up within a day first and then between days, so a key with
    very many versions, such as the missing one, is spread over its days.  Whole rows are
    brought together by key and day once; between days only times are moved.
    """
    key, time = config.key, config.ingest_time
    # Columns without NULL, so that the join can use the rows where they are.
    place = {"_known": F.col(key).isNotNull(), "_key": F.coalesce(key, F.lit("")), "_day": F.coalesce(F.unix_date(X.utc_date(time)), F.lit(_NO_DAY))}
    dated = bronze.select(*BRONZE_COLUMNS).withColumns(place)
    firsts = dated.groupBy(*place).agg(F.min(time).alias("_first"))
    days = Window.partitionBy("_known", "_key").orderBy("_day")
    firsts = firsts.select(*place, F.lead("_first").over(days).alias("_next")).where("_next is not null")
    together = dated.drop(key).repartition(*place)
    versions = newest(together, [*place, time], [c for c in config.version_order if c != time])
    followed = versions.withColumn("_later", F.lead(time).over(Window.partitionBy(*place).orderBy(F.asc_nulls_first(time))))
    joined = followed.join(firsts, [*place], "left").withColumn(key, F.when(F.col("_known"), F.col("_key")))
    until = F.coalesce("_later", "_next")
    kept = [c for c in SILVER_COLUMNS if c not in (key, time, "silver_processed_at")]
    return enrich(joined.withColumn("_until", until), config, keep=["_until"]).select(
        key, F.col(time).alias("valid_from"), F.col("_until").alias("valid_to"), F.col("_until").isNull().alias("is_current"), *kept
    )


def daily_revenue_as_known(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """(known_date, sale_date, total_revenue, valid_transaction_count) as of each ingestion day.

    A sale has one version per day on which it was delivered, and counts from then
    until the day of the next.  Versions are summed by these days before they are
    repeated for every day that they cover, so only sums are repeated.  Rows without
    an ingestion time were known from the beginning.
    """
    key = config.key
    dated = bronze.select(*BRONZE_COLUMNS).withColumn("_from", X.utc_date(config.ingest_time))
    # One entry per calendar day with deliveries.
    calendar = dated.agg(F.collect_set("_from")).scalar()
    by_day = Window.partitionBy(key).orderBy(F.asc_nulls_first("_from"))
    versions = newest(dated, [key, "_from"], config.version_order).withColumn("_to", F.lead("_from").over(by_day))
    valid = versions.transform(cast_numerics).transform(add_total_amount).transform(classify_invalid, config)
    sums = (
        valid.where("invalid_reason is null")
        .groupBy("_from", "_to", X.utc_date(config.event_time).alias("sale_date"))
        .agg(F.sum("total_amount").alias("_revenue"), F.count("*").alias("_sales"))
        .withColumn("_days", calendar)
    )
    covered = F.expr("filter(_days, d -> (_from is null or d >= _from) and (_to is null or d < _to))")
    return (
        sums.withColumn("known_date", F.explode(covered))
        .groupBy("known_date", "sale_date")
        .agg(F.sum("_revenue").alias("total_revenue"), F.sum("_sales").alias("valid_transaction_count"))
    )


def sales_counted_twice(latest: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales held more than once because their ids differ only in case or edge spaces.

    ``latest`` has one Bronze row per exact id, as Silver keeps them.  Returns the
    revenue that they count together and what the latest version alone would count.
    """
    rows = latest.where(~X.is_blank(config.key)).select(
        "*", X.loose_text(config.key).alias("sale_id"), X.survivor_key(config.version_order).alias("_version")
    )
    rows = (
        rows.transform(cast_numerics)
        .transform(add_total_amount)
        .transform(classify_invalid, config)
        .transform(flag_validity)
        .withColumn("_counted", F.when(F.col("is_valid"), F.col("total_amount")).otherwise(0.0))
    )
    return (
        rows.groupBy("sale_id")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if("is_valid").alias("valid_rows"),
            F.sum("_counted").alias("counted_revenue"),
            F.max(F.struct("_version", "_counted"))["_counted"].alias("latest_revenue"),
        )
        .where("silver_rows > 1")
    )


def revenue_forecast(known: DataFrame, days: int = 7) -> DataFrame:
    """(sale_date, known_revenue, age_days, forecast_revenue): what late deliveries will still add.

    ``known`` is what ``daily_revenue_as_known`` gives.  Revenue counts as final ``days``
    after the sale day.  How much it grows from one age to the next is learned from all
    sale days old enough to show it, and a younger day's revenue is carried on by the
    growth of the ages that it has yet to reach.  All steps work on one row per sale
    day, whose array has an entry for each day on which its revenue was known.
    """
    calendar = known.agg(F.array_sort(F.collect_set("known_date"))).scalar()
    by_day = known.groupBy("sale_date").agg(F.map_from_entries(F.collect_list(F.struct("known_date", "total_revenue"))).alias("_known"))
    last = F.element_at("_calendar", -1)
    ages = by_day.withColumn("_calendar", calendar).select(
        "sale_date", "_known", last.alias("_today"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("age"), "_calendar"
    )
    # The latest known date by which the sale day had this age.
    seen = F.expr("array_max(filter(_calendar, d -> d <= date_add(sale_date, age)))")
    revenue = F.coalesce(F.try_element_at("_known", seen), F.lit(0.0))
    aged = ages.where("date_add(sale_date, age) <= _today").select("sale_date", "age", revenue.alias("revenue"))
    before = F.lag("revenue").over(Window.partitionBy("sale_date").orderBy("age"))
    sums = aged.withColumn("before", before).where("age > 0").groupBy("age").agg(F.sum("revenue").alias("r"), F.sum("before").alias("b"))
    growth = F.when(F.col("b") == 0, 1.0).otherwise(F.col("r") / F.col("b")).alias("growth")
    growths = sums.select("age", growth).agg(F.array_sort(F.collect_list(F.struct("age", "growth")))).scalar()
    today = by_day.withColumn("_today", F.element_at(calendar, -1)).withColumn("known_revenue", F.try_element_at("_known", "_today"))
    aged = today.where("known_revenue is not null").withColumn(
        "age_days", F.greatest(F.date_diff("_today", "sale_date"), F.lit(0)).cast("long")
    )
    ahead = F.expr("aggregate(filter(_growths, g -> g.age > age_days), 1D, (total, g) -> total * g.growth)")
    return aged.withColumn("_growths", F.coalesce(growths, F.array().cast("array<struct<age:int,growth:double>>"))).select(
        "sale_date", "known_revenue", "age_days", (F.col("known_revenue") * ahead).alias("forecast_revenue")
    )
