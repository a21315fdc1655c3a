"""Dimensions beyond the core star schema: products with their list prices, and a calendar with holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.dates import calendar
from salesgrid.sources.store import TableStore
from salesgrid.sources.tables import RawLayer, read_table


def product_price_dim(products: DataFrame, entries: DataFrame, books: DataFrame) -> DataFrame:
    """One row per product with its price in the standard and in the partner price book.

    Of several entries of a product in one book an active one wins, then the later loaded, then the greater id."""
    listed = entries.join(books, entries["id"] == books["pricebook_entry_id"])

    def price(book: str):
        order = F.struct(F.coalesce("is_active", F.lit(False)), "loaded_at", "id")
        return F.max_by("unit_price", F.when(F.col("pricebook_name") == book, order))

    prices = listed.groupBy(F.col("product2_id").alias("product_id")).agg(
        price("Standard").alias("standard_price"), price("Partner").alias("partner_price"))
    return (products.select(F.md5("id").alias("product_key"), F.col("id").alias("product_id"),
                            F.col("name").alias("product_name"), F.col("family").alias("product_family"),
                            "product_code", "is_active")
            .join(prices, "product_id", "left")
            .select("product_key", "product_id", "product_name", "product_family", "product_code", "is_active",
                    "standard_price", "partner_price"))


def holiday_calendar(holidays: DataFrame, country: str = "US", fiscal_year_start_month: int = 2) -> DataFrame:
    """The calendar with fiscal years and quarters, weekends and the holidays of one country."""
    days = calendar(holidays.sparkSession, fiscal_year_start_month=fiscal_year_start_month)
    free = (holidays.where(F.col("country") == country)
            .select(F.col("holiday_date").alias("date_day"), F.lit(True).alias("is_holiday")).distinct())
    fiscal_month = F.pmod(F.col("month") - fiscal_year_start_month, F.lit(12))
    return days.join(free, "date_day", "left").select(
        F.date_format("date_day", "yyyyMMdd").cast("int").alias("date_key"), "date_day", "year", "quarter", "month",
        "fiscal_year", (F.floor(fiscal_month / 3) + 1).cast("int").alias("fiscal_quarter"), "is_weekend",
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"))


# ------------------------------------------------------------------ jobs: (spark, data_dir) -> DataFrame


def product_price_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawLayer(spark, data_dir)
    prices = product_price_dim(raw.products, raw.pricebook_entries, read_table(spark, data_dir, "pricebook_entry_books"))
    return TableStore.for_source(spark, data_dir, "marts").publish("product_price_dim", prices)


def holiday_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = holiday_calendar(read_table(spark, data_dir, "holidays"))
    return TableStore.for_source(spark, data_dir, "marts").publish("holiday_calendar", days)
