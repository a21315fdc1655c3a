"""Products to offer to customers, from what accounts with the same products bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.sources.tables import RawLayer

OFFERS = 5


def purchases(opportunities: DataFrame, line_items: DataFrame) -> DataFrame:
    """The distinct (account_id, product_id) of won deals."""
    won = opportunities.where("is_won and account_id is not null").select(F.col("id").alias("opportunity_id"), "account_id")
    return (line_items.where("product2_id is not null").select("opportunity_id", F.col("product2_id").alias("product_id"))
            .join(won, "opportunity_id").select("account_id", "product_id").distinct())


def similar_products(bought: DataFrame) -> DataFrame:
    """(product_id, other, score): accounts that bought both products over accounts that bought at least one.

    Accounts with the same set of products are counted together first, so that pairs are made once per set."""
    baskets = (bought.groupBy("account_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count("*").alias("accounts")))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    both = (baskets.where("size(basket) > 1").select("basket", "accounts", F.explode("basket").alias("product_id"))
            .select("product_id", "accounts", F.explode("basket").alias("other")).where("product_id != other")
            .groupBy("product_id", "other").agg(F.sum("accounts").alias("both")))
    others = buyers.select(F.col("product_id").alias("other"), F.col("buyers").alias("other_buyers"))
    return both.join(buyers, "product_id").join(others, "other").select(
        "product_id", "other", (F.col("both") / (F.col("buyers") + F.col("other_buyers") - F.col("both"))).alias("score"))


def cross_sell_recommendations(opportunities: DataFrame, line_items: DataFrame, products: DataFrame,
                               offers: int = OFFERS) -> DataFrame:
    """Per account the active products that it hasn't bought and that are most similar to one it has.

    An account with n products needs only the first n + ``offers`` - 1 products similar to each: at most n - 1 of those
    are bought already, and any later one has enough better ones before it."""
    bought = purchases(opportunities, line_items)
    active = products.where("is_active").select(F.col("id").alias("other")).distinct()
    by_score = Window.partitionBy("product_id").orderBy(F.desc("score"), "other")
    similar = similar_products(bought).join(active, "other").withColumn("place", F.row_number().over(by_score))
    counts = bought.groupBy("account_id").agg(F.count("*").alias("n"))
    chances = (bought.join(counts, "account_id").join(similar, "product_id").where(F.col("place") <= F.col("n") + offers - 1)
               .groupBy("account_id", "other")
               .agg(F.min(F.struct((-F.col("score")).alias("rest"), "product_id")).alias("best")))
    new = chances.join(bought.withColumnRenamed("product_id", "other"), ["account_id", "other"], "left_anti")
    best_first = Window.partitionBy("account_id").orderBy("best.rest", "other")
    return new.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= offers).select(
        "account_id", "rank", F.col("other").alias("product_id"), (-F.col("best.rest")).alias("score"),
        F.col("best.product_id").alias("because_product_id"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def cross_sell_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    return cross_sell_recommendations(raw.opportunities, raw.opportunity_line_items, raw.products)
