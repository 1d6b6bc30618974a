"""The weekly reports as jobs: each is computed once, stored, and published as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import conversion, signups
from tallyline.plans.accounts import snapshot_date_range
from tallyline.plans.source import materialize
from tallyline.session import fresh_path
from tallyline.sources.writers import write_report_csv


def weekly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the weekly funnel in order of weeks."""
    report = materialize(spark, conversion.weekly_funnel(spark, base_dir), "weekly_funnel")
    write_report_csv(report, fresh_path(spark, "weekly_funnel_csv"), ["week_start"])
    return report


def weekly_signup_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the signups of the report week in order of their dates."""
    report = materialize(spark, signups.weekly_signup_list(spark, base_dir), "weekly_signup_list")
    write_report_csv(report, fresh_path(spark, "weekly_signup_list_csv"), ["signup_date", "company_code"])
    return report


def weekly_signup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish this week against last week, stamped with snapshot date, week and policy version."""
    snap = snapshot_date_range(spark, base_dir)[1]
    report = materialize(spark, signups.weekly_signup_report(spark, base_dir, snap=snap), "weekly_signup_report")
    signups.publish_weekly_report(report, fresh_path(spark, "weekly_signup_report_csv"), snap, signups.report_week(snap))
    return report


def weekly_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the year-to-date table with the notes on weeks that a source does not cover."""
    report = materialize(spark, conversion.weekly_ytd(spark, base_dir), "weekly_ytd")
    conversion.publish_weekly_ytd(report, fresh_path(spark, "weekly_ytd_csv"), conversion.feed_start(spark, base_dir))
    return report
