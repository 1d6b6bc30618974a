"""Jobs that build stored tables for fast reads and compare stored states of the account feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.reconcile import changed_columns
from tallyline.operators.snapshot_load import KEY, conform_snapshot
from tallyline.plans import source as src
from tallyline.plans.loads import SOURCE_TABLES, STORED_ORDER
from tallyline.schemas import SNAPSHOT_COLUMNS
from tallyline.session import fresh_path
from tallyline.sources.tables import read_table
from tallyline.sources.writers import write_table


def build_event_tables(spark: SparkSession, base_dir: str, warehouse: str) -> None:
    """Write trips, console logins and app logins under warehouse by month, each customer's rows lying together. Building
    again replaces the tables."""
    rows = {"trips": src.tombstone_apply, "admin_logins": src.admin_login_version_merge, "app_logins": src.app_login_append}
    for name, current in rows.items():
        month, day = SOURCE_TABLES[name][2]
        write_table(current(spark, base_dir).withColumn(month, F.date_format(day, "yyyy-MM")), f"{warehouse}/{name}", [month], STORED_ORDER[name])


def event_tables_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the event tables; returns the rows and owners (companies, for app logins users) of each stored month."""
    warehouse = fresh_path(spark, "event_tables")
    build_event_tables(spark, base_dir, warehouse)
    out = None
    for name, order in STORED_ORDER.items():
        month = F.to_date(F.concat(SOURCE_TABLES[name][2][0], F.lit("-01")))
        counts = spark.read.parquet(f"{warehouse}/{name}").groupBy(month.alias("month")).agg(
            F.count("*").alias("row_count"), F.count_distinct(order[0]).alias("owners")).select(F.lit(name).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


def upload_states(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot table as first uploaded and as last uploaded. Left out are accounts of a day whose
    rows in one of these two uploads contradict each other."""
    values = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in (*KEY, "upload_date")])
    uploads = conform_snapshot(landing).where(F.col("company_code").isNotNull() & F.col("snapshot_date").isNotNull()).withColumn("_v", values) \
        .groupBy(*KEY, "upload_date").agg(F.min("_v").alias("_v"), F.max("_v").alias("_other"))
    upload = F.struct("_v", F.col("_v").eqNullSafe(F.col("_other")).alias("clear"))
    both = uploads.groupBy(*KEY).agg(F.min_by(upload, "upload_date").alias("first"), F.max_by(upload, "upload_date").alias("last")) \
        .where("first.clear and last.clear")
    return both.select(*KEY, "first._v.*"), both.select(*KEY, "last._v.*")


def upload_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and column: how many accounts a later upload changed, and by how much in all.

    Both states are stored by day; days with equal checksums are not looked at again.
    """
    root = fresh_path(spark, "upload_states")
    for name, state in zip(("first", "last"), upload_states(read_table(spark, base_dir, "account_snapshots")), strict=True):
        write_table(state, f"{root}/{name}", ["snapshot_date"])
    changes = changed_columns(spark.read.parquet(f"{root}/first"), spark.read.parquet(f"{root}/last"), ["company_code"], "snapshot_date")
    return changes.select("snapshot_date", "column_name", F.col("changed_rows").alias("changed_accounts"), "change_sum")
