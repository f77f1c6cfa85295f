"""Deliveries whose values are distributed unlike those of all earlier ones.

Batches are taken in delivery order, and each is compared with everything before it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgate.config import DEFAULT_CONFIG, QualityConfig
from tillgate.functions import exprs as X
from tillgate.operators.incremental import BATCH, batch_order

TEXTS = ("store_id", "product_id", "quantity")

#: How often chance alone may flag a column of a batch, at most.
CHANCE = 0.001
#: Batches that one task compares in turn, from the history before the first of them.  It
#: holds their values at once, while another block costs only one row per distinct value.
BLOCK_STEPS = 32


def _unpivot(rows: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Rows per step, column and value, counted."""
    values = [F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in columns.items()]
    return rows.select("step", F.inline(F.array(*values))).groupBy("step", "column_name", "value").agg(F.count("*").alias("n"))


def _share_distances(counts: DataFrame, steps: DataFrame) -> DataFrame:
    """Half the summed differences between the values' shares in a batch and before it, and what chance explains.

    Values that the batch lacks add their whole earlier share, so only its own are looked
    up.  For a sample of the history, the expected distance is at most half the sum of
    all values' standard errors, and it exceeds that by the rest of ``limit`` by chance only.
    """
    earlier = Window.partitionBy("column_name", "value").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    met = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(steps, "step")
    share = F.when(F.col("history") > 0, F.col("before") / F.col("history")).otherwise(0.0)
    sums = met.groupBy("column_name", "step", "size", "history").agg(
        F.sum(F.abs(F.col("n") / F.col("size") - share) - share).alias("excess"),
        F.sum(F.sqrt(F.col("before") + F.col("n")) - F.sqrt("before")).alias("growth"),
    )
    # The sum of the square roots of all values' earlier counts; one row a batch.
    past = Window.partitionBy("column_name").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    spread = 1 / F.col("size") + 1 / F.col("history")
    expected = F.col("roots") / F.sqrt("history") * F.sqrt(spread) / 2
    return (
        sums.withColumn("roots", F.sum("growth").over(past))
        .where("history > 0")
        .select("step", "column_name", ((F.col("excess") + 1) / 2).alias("distance"), (expected + F.sqrt(-math.log(CHANCE) / 2 * spread)).alias("limit"))
    )


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Greatest difference of the cumulative shares for each step of a block; step -1 holds the history before it."""
    values, place = np.unique(rows["value"].to_numpy(), return_inverse=True)
    steps, n = rows["step"].to_numpy(), rows["n"].to_numpy()
    before, found = np.zeros(len(values)), []
    for step in np.unique(steps):
        own = np.bincount(place[steps == step], n[steps == step], len(values))
        if step >= 0 and before.any():
            gap = np.abs(np.cumsum(own) / own.sum() - np.cumsum(before) / before.sum()).max()
            found.append((step, rows["column_name"].iloc[0], gap))
        before += own
    return pd.DataFrame(found, columns=["step", "column_name", "distance"])


def _rank_distances(counts: DataFrame, steps: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov distance of each batch from its history, and the limit of what chance explains.

    The history is needed at every value it holds, so blocks of batches are compared each
    in a task, which gets one row for each distinct value before the block.
    """
    block = F.floor(F.col("step") / BLOCK_STEPS)
    counts = counts.withColumn("block", block)
    by_value = Window.partitionBy("column_name", "value").orderBy("block")
    last = steps.agg(F.max(block)).scalar()
    sums = counts.groupBy("column_name", "value", "block").agg(F.sum("n").alias("n"))
    until = F.coalesce(F.lead("block").over(by_value), last)
    history = (
        sums.select("column_name", "value", F.sum("n").over(by_value).alias("n"), "block", until.alias("_until"))
        .where("_until > block")
        .select("column_name", "value", "n", F.explode(F.sequence(F.col("block") + 1, F.col("_until"))).alias("block"))
    )
    every = counts.unionByName(history.withColumn("step", F.lit(-1).cast("long")))
    found = every.groupBy("column_name", "block").applyInPandas(_compare_block, "step long, column_name string, distance double")
    limit = F.sqrt(math.log(2 / CHANCE) / 2 * (1 / F.col("size") + 1 / F.col("history")))
    return found.join(steps, "step").select("step", "column_name", "distance", limit.alias("limit"))


def batch_drift(bronze: DataFrame, config: QualityConfig = DEFAULT_CONFIG) -> DataFrame:
    """(source_batch, column_name, distance, drifted) for every batch that others came before.

    Ids and quantities are compared as texts, prices and lags by rank, NULL lowest.
    ``drifted`` is set where the distance exceeds what a random sample of the history
    would show in one of a thousand cases.
    """
    order = batch_order(bronze, config)
    sizes = bronze.groupBy(F.col(BATCH).alias("_batch")).agg(F.count("*").alias("size"))
    # One row per batch.
    so_far = F.sum("size").over(Window.orderBy("step")) - F.col("size")
    steps = order.join(sizes, F.col(BATCH).eqNullSafe(F.col("_batch"))).select(BATCH, "step", "size", so_far.alias("history"))
    batches = steps.select(F.col(BATCH).alias("_batch"), "step")
    rows = bronze.join(batches, F.col(BATCH).eqNullSafe(F.col("_batch")))
    lag = X.lag_minutes(config.event_time, config.ingest_time)
    lowest = F.lit(float("-inf"))
    numbers = {"unit_price": F.coalesce(X.parse_price("unit_price"), lowest), "lag": F.coalesce(lag.cast("double"), lowest)}
    texts = _share_distances(_unpivot(rows, {c: F.col(c) for c in TEXTS}), steps.drop(BATCH))
    found = texts.unionByName(_rank_distances(_unpivot(rows, numbers), steps.drop(BATCH)))
    return found.join(steps.select(BATCH, "step"), "step").select(
        BATCH, "column_name", "distance", (F.col("distance") > F.col("limit")).alias("drifted")
    )
