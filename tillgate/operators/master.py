"""Sales seen through master data: what was in force at the time, and what was not listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.functions import exprs as X


def in_force(sales: DataFrame, master: DataFrame, key: str, columns: list[str], time: str = "transaction_time") -> DataFrame:
    """``sales`` with ``columns`` of the ``master`` version that held at each sale.

    A version holds from its ``valid_from`` until the id's next one.  Sales without a
    version keep their row, with those columns NULL.
    """
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    versions = master.select(F.col(key).alias("_id"), F.col("valid_from").alias("_from"), following.alias("_until"), *columns)
    held = (F.col(time) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return sales.join(versions, (sales[key] == versions["_id"]) & held, "left").drop("_id", "_from", "_until")


def sales_mart(silver: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales per UTC sale day, region and category, next to their value at list price.

    A sale whose product had no list price counts there with what was paid.
    """
    valid = silver.where("is_valid").select("store_id", "product_id", "transaction_time", "quantity", "total_amount")
    placed = in_force(valid, stores, "store_id", ["region"])
    priced = in_force(placed, products, "product_id", ["category", "list_price"])
    return priced.groupBy(X.utc_date("transaction_time").alias("sale_date"), "region", "category").agg(
        F.count("*").alias("sales"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.coalesce(F.col("quantity") * F.col("list_price"), F.col("total_amount"))).alias("list_revenue"),
    )


def unlisted_ids(bronze: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and product ids on sales made before master data listed them, or never listed.

    ``suggested_id`` is the listed id that differs only in case or edge spaces.  Only
    an id's first ``valid_from`` matters, so each sale meets at most one master row.
    """

    def ids(df: DataFrame, **columns: str) -> DataFrame:
        kinds = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for kind, c in columns.items()]
        return df.select("*", F.inline(F.array(*kinds)))

    used = ids(bronze.select("store_id", "product_id", "transaction_time"), store="store_id", product="product_id")
    used = used.where(~X.is_blank("id")).select("kind", "id", "transaction_time")
    listed = ids(stores.select("store_id", "valid_from"), store="store_id").select("kind", "id", "valid_from")
    listed = listed.unionByName(
        ids(products.select("product_id", "valid_from"), product="product_id").select("kind", "id", "valid_from")
    )
    first = listed.groupBy("kind", "id").agg(F.min("valid_from").alias("_first"))
    alike = listed.groupBy("kind", X.loose_text("id").alias("_loose")).agg(F.min("id").alias("suggested_id"))
    unlisted = F.col("_first").isNull() | (F.col("transaction_time") < F.col("_first"))
    counts = used.join(first, ["kind", "id"], "left").groupBy("kind", "id").agg(
        F.count("*").alias("total_rows"), X.count_when(unlisted).alias("unlisted_rows")
    )
    found = counts.where("unlisted_rows > 0").withColumn("_loose", X.loose_text("id"))
    return found.join(alike, ["kind", "_loose"], "left").select("kind", "id", "total_rows", "unlisted_rows", "suggested_id")


def _with_deletions(text: Column, errors: int) -> Column:
    """``text`` and every text that is left when up to ``errors`` of its characters go."""
    without = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.left(t, i - 1), F.substring(t, i + 1, F.length(t))))
    found = F.array(text)
    for _ in range(errors):
        shorter = F.flatten(F.transform(F.filter(found, lambda t: t != ""), without))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def misspelt_ids(unlisted: DataFrame, stores: DataFrame, products: DataFrame, errors: int = 2) -> DataFrame:
    """The listed id that each never listed one is nearest to, within ``errors`` typing errors.

    ``unlisted`` is what ``unlisted_ids`` gives; ids that were listed later are right.  An error adds, drops or changes one
    character; case and edge spaces do not count.  ``equally_near`` tells how many listed
    ids are as near as the suggested one, the smallest of them, so that guesses can be told
    from finds.  Two texts so alike share one that deletions leave of both, so only ids
    that meet in such a text are compared.  Ids too long for any listed one are left out.
    """
    listed = stores.select(F.lit("store").alias("kind"), F.col("store_id").alias("listed")).unionByName(
        products.select(F.lit("product").alias("kind"), F.col("product_id").alias("listed"))
    )
    listed = listed.distinct().withColumn("_right", X.loose_text("listed"))
    longest = listed.agg(F.max(F.length("_right"))).scalar()
    known = listed.select("kind", "listed", "_right", F.explode(_with_deletions(F.col("_right"), errors)).alias("_rest"))
    typed = unlisted.join(listed.select("kind", F.col("listed").alias("id")), ["kind", "id"], "left_anti")
    typed = typed.withColumn("_typed", X.loose_text("id")).where(F.length("_typed") <= longest + errors)
    typed = typed.select("kind", "id", "total_rows", "unlisted_rows", "_typed")
    met = typed.withColumn("_rest", F.explode(_with_deletions(F.col("_typed"), errors))).join(known, ["kind", "_rest"])
    near = met.select("kind", "id", "total_rows", "unlisted_rows", "listed", F.levenshtein("_typed", "_right").alias("typing_errors")).distinct()
    near = near.where(F.col("typing_errors") <= errors)
    counted = near.groupBy("kind", "id", "total_rows", "unlisted_rows", "typing_errors").agg(
        F.min("listed").alias("suggested_id"), F.count("*").alias("equally_near")
    )
    best = F.min(F.struct("typing_errors", "suggested_id", "equally_near")).alias("_best")
    return counted.groupBy("kind", "id", "total_rows", "unlisted_rows").agg(best).select(
        "kind", "id", "total_rows", "unlisted_rows", "_best.suggested_id", "_best.typing_errors", "_best.equally_near"
    )
