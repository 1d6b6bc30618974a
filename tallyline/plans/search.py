"""Web-search traffic reports: per page and day, per month, year over year, and a dashboard.

Rates are ratios of sums (clicks over impressions, summed position over impressions), never
averages of per-row rates, and repeated export rows are summed, not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import read_table


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))


def page_daily(search: DataFrame) -> DataFrame:
    """Per date, page, country and device: clicks, impressions, click rate and position (ratios of sums)."""
    out = search.groupBy("data_date", "url", "country", "device").agg(
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("sum_position").alias("_pos"),
    )
    return out.select("data_date", "url", "country", "device", "clicks", "impressions",
                      _ratio("clicks", "impressions").alias("ctr"),
                      _ratio("_pos", "impressions").alias("avg_position"))


def monthly(search: DataFrame) -> DataFrame:
    """Site-wide clicks, impressions, click rate and weighted position per month."""
    out = search.groupBy(F.date_format("data_date", "yyyy-MM").alias("ym")).agg(
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("sum_position").alias("_pos"),
    )
    return out.select("ym", "clicks", "impressions", _ratio("clicks", "impressions").alias("ctr"),
                      _ratio("_pos", "impressions").alias("avg_position_weighted"))


def year_over_year(months: DataFrame) -> DataFrame:
    """Each month against the same calendar month a year earlier (a calendar self-join, so a
    missing month never shifts the comparison)."""
    cur = months.select(
        "ym", F.substring("ym", 1, 4).cast("int").alias("yr"), F.substring("ym", 6, 2).cast("int").alias("mo"),
        "clicks", "impressions", "ctr")
    prev = cur.select(
        (F.col("yr") + 1).alias("yr"), "mo",
        F.col("clicks").alias("clicks_prev_year"), F.col("impressions").alias("impressions_prev_year"),
        F.col("ctr").alias("ctr_prev_year"))
    df = cur.join(prev, ["yr", "mo"], "left")

    def growth(now: str, before: str):
        return F.when(F.col(before) != 0, (F.col(now) - F.col(before)).cast("double") / F.col(before))

    return df.select(
        "ym", "yr", "mo", "clicks", "clicks_prev_year", growth("clicks", "clicks_prev_year").alias("clicks_yoy"),
        "impressions", "impressions_prev_year", growth("impressions", "impressions_prev_year").alias("impressions_yoy"),
        "ctr", "ctr_prev_year", (F.col("ctr") - F.col("ctr_prev_year")).alias("ctr_delta"),
    )


def dashboard(daily: DataFrame, yoy: DataFrame) -> DataFrame:
    """Daily page rows with their month's site-wide comparison. The comparison table has one row
    per month, bounded by the calendar, so it is broadcast."""
    side = yoy.select("ym", "clicks_prev_year", "impressions_prev_year", "clicks_yoy", "impressions_yoy",
                      "ctr_prev_year", "ctr_delta")
    return daily.withColumn("ym", F.date_format("data_date", "yyyy-MM")).join(F.broadcast(side), "ym", "left").select(
        "data_date", "ym", "url", "country", "device", "clicks", "impressions", "ctr", "avg_position",
        "clicks_prev_year", "impressions_prev_year", "clicks_yoy", "impressions_yoy", "ctr_prev_year", "ctr_delta")


def search_page_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search traffic per date, page, country and device."""
    return page_daily(read_table(spark, base_dir, "search_stats"))


def search_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-wide search traffic per calendar month."""
    return monthly(read_table(spark, base_dir, "search_stats")).orderBy("ym")


def search_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month against the same month a year earlier."""
    return year_over_year(monthly(read_table(spark, base_dir, "search_stats")))


def search_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily page rows with their month's year-over-year comparison."""
    search = read_table(spark, base_dir, "search_stats")
    return dashboard(page_daily(search), year_over_year(monthly(search)))
