"""Load jobs that write tables: the account feed, the nightly source merge, manual overrides,
the one-off annual load and the daily company snapshot.

Each ``(spark, base_dir)`` entry point runs the job into a new folder under the shared work
folder (``spark.checkpoint.dir``) and returns the written table read back.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.operators import accounts as acc
from tallyline.operators import company as co
from tallyline.operators import runlog
from tallyline.operators.history import latest_per_account
from tallyline.operators.snapshot_load import load_snapshots
from tallyline.operators.table_merge import mark_tombstones, upsert_table
from tallyline.plans import health
from tallyline.plans import source as src
from tallyline.schemas import (
    ADMIN_LOGIN_COLUMNS,
    APP_LOGIN_COLUMNS,
    COMPANY_COLUMNS,
    PAYMENT_COLUMNS,
    SNAPSHOT_COLUMNS,
    TOMBSTONE_COLUMNS,
    TRIP_COLUMNS,
    USER_COLUMNS,
)
from tallyline.session import fresh_path
from tallyline.sources.tables import dt_range, extract_range, read_table, table_path
from tallyline.sources.writers import overwrite_partitions, partition_folder, path_exists, write_table

# Product-database tables: key, columns, derived partition (column, source), whether they only grow.
SOURCE_TABLES = {
    "trips": ("trip_id", TRIP_COLUMNS, ("trip_month", "trip_date"), False),
    "companies": ("company_seq", COMPANY_COLUMNS, None, False),
    "company_users": ("user_id", USER_COLUMNS, None, False),
    "payments": ("payment_id", PAYMENT_COLUMNS, None, False),
    "admin_logins": ("login_id", ADMIN_LOGIN_COLUMNS, ("created_month", "created_at"), False),
    "app_logins": ("login_id", APP_LOGIN_COLUMNS, ("created_month", "created_at"), True),
}
# Rows of one customer lie together in these tables, so that reading a customer skips the others.
STORED_ORDER = {"trips": ["company_seq", "trip_date"], "admin_logins": ["company_seq", "user_uid"], "app_logins": ["user_uid", "created_at"]}


def snapshot_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the whole upload range of the account feed in one job into a new table."""
    landing = table_path(base_dir, "account_snapshots")
    lo, hi = dt_range(read_table(spark, base_dir, "account_snapshots"))
    root = fresh_path(spark, "snapshot_backfill")
    return load_snapshots(spark, landing, f"{root}/snapshots", f"{root}/run_log", lo, hi, "snapshot_backfill")


def snapshot_daily_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nightly path: the table holds every upload but the last, then the last day is loaded."""
    landing = table_path(base_dir, "account_snapshots")
    lo, hi = dt_range(read_table(spark, base_dir, "account_snapshots"))
    root = fresh_path(spark, "snapshot_daily")
    table, log = f"{root}/snapshots", f"{root}/run_log"
    if lo < hi:
        load_snapshots(spark, landing, table, log, lo, hi - timedelta(days=1), "snapshot_backfill")
    return load_snapshots(spark, landing, table, log, hi, hi, "snapshot_daily_load")


def snapshot_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run log of loading the whole feed, then replaying its last upload date: the replay must
    report 0 inserted and every row updated, and dates without an upload report EMPTY."""
    landing = table_path(base_dir, "account_snapshots")
    lo, hi = dt_range(read_table(spark, base_dir, "account_snapshots"))
    root = fresh_path(spark, "snapshot_audit")
    table, log = f"{root}/snapshots", f"{root}/run_log"
    load_snapshots(spark, landing, table, log, lo, hi, "snapshot_backfill")
    load_snapshots(spark, landing, table, log, hi, hi, "snapshot_replay")
    return runlog.read(spark, log).select("job_name", "target_date", "status", "inserted_rows", "updated_rows",
                                          "rejected_rows")


def _partition_expr(spec):
    if spec is None:
        return None
    name, col = spec
    return name, F.date_format(F.col(col), "yyyy-MM")


def _extract_range(spark: SparkSession, base_dir: str, names: list[str]) -> tuple[date, date]:
    """First and last extract date over several tables."""
    return extract_range(*[read_table(spark, base_dir, name) for name in names])


def merge_source_day(spark: SparkSession, base_dir: str, warehouse: str, day: date,
                     start: date | None = None) -> DataFrame:
    """Merge the extracts dated ``start..day`` (default: only ``day``) of every product-database
    table into the stored tables under ``warehouse``, apply all tombstones, and return the
    run-log rows of this run. From ``date.min`` on, extracts with a broken, even older date are merged too."""
    since = F.lit(True) if start == date.min else F.col("dt") >= F.lit(start or day)
    return _merge_source(spark, base_dir, warehouse, day, since & (F.col("dt") <= F.lit(day)))


def _merge_source(spark: SparkSession, base_dir: str, warehouse: str, day: date, chosen: Column) -> DataFrame:
    """merge_source_day for the chosen extracts, logged under day."""
    log = f"{warehouse}/run_log"
    for name, (key, columns, part, append_only) in SOURCE_TABLES.items():
        extracts = read_table(spark, base_dir, name).where(chosen)
        upsert_table(spark, extracts, f"{warehouse}/{name}", log, key, list(columns), day, f"merge_{name}",
                     _partition_expr(part), append_only=append_only, sort_by=STORED_ORDER.get(name))
    tomb = read_table(spark, base_dir, "trip_tombstones").where(chosen)
    tomb_path = f"{warehouse}/trip_tombstones"
    upsert_table(spark, tomb, tomb_path, log, "trip_id", list(TOMBSTONE_COLUMNS), day, "merge_trip_tombstones")
    # Every stored tombstone is applied, so a later trip update cannot undo an earlier deletion.
    if path_exists(spark, tomb_path):
        mark_tombstones(spark, spark.read.parquet(tomb_path), f"{warehouse}/trips", log, day, sort_by=STORED_ORDER["trips"])
    else:
        runlog.append(spark, log, [runlog.entry(day, "tombstones", f"{warehouse}/trips", "EMPTY")])
    return runlog.read(spark, log).where(F.col("target_date") == F.lit(day))


def _initial_and_nightly(first: date, last: date) -> list[tuple[date, Column]]:
    """The two runs that load a new table, as (run date, filter on extracts): all extracts before the last date, however
    old, then the last date. One run if there is one date."""
    if first == last:
        return [(last, F.col("dt").isNotNull())]
    return [(last - timedelta(days=1), F.col("dt") < F.lit(last)), (last, F.col("dt") >= F.lit(last))]


def merge_table(spark: SparkSession, base_dir: str, name: str, log_extracts: bool = False) -> tuple[str, str]:
    """Load one product-database table the way the nightly job does: every extract but the last
    date as one batch into a new table, then the last date as the nightly batch; returns the paths of the
    stored table and its run log. log_extracts: a log row for each extract date, not for each batch."""
    key, columns, part, append_only = SOURCE_TABLES[name]
    extracts = read_table(spark, base_dir, name)
    root = fresh_path(spark, f"{name}_merge")
    table, log = f"{root}/{name}", f"{root}/run_log"
    for day, chosen in _initial_and_nightly(*extract_range(extracts)):
        upsert_table(spark, extracts.where(chosen), table, log, key, list(columns), day, f"merge_{name}", _partition_expr(part),
                     append_only=append_only, sort_by=STORED_ORDER.get(name), log_extracts=log_extracts)
    return table, log


def merge_table_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table after merge_table. Writes are partitioned as the table requires, NULL keys are rejected and
    counted, and each run appends its affected-row counts to the table's run log."""
    return spark.read.parquet(merge_table(spark, base_dir, name)[0]).select(*SOURCE_TABLES[name][1])


def trip_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip table built by the nightly merge job (month partitions, run log)."""
    return merge_table_job(spark, base_dir, "trips")


def trip_merge_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all trip extracts into a new trip table kept by month; returns the log, one row for each extract."""
    _, log = merge_table(spark, base_dir, "trips", log_extracts=True)
    return runlog.read(spark, log).select(
        F.col("target_date").alias("load_date"), F.col("inserted_rows").alias("inserted"), F.col("updated_rows").alias("updated"),
        (F.col("inserted_rows") + F.col("updated_rows")).alias("affected_rows"), "status")


def company_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The company table built by the nightly merge job (run log)."""
    return merge_table_job(spark, base_dir, "companies")


def user_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table built by the nightly merge job (run log)."""
    return merge_table_job(spark, base_dir, "company_users")


def payment_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment table built by the nightly merge job (run log)."""
    return merge_table_job(spark, base_dir, "payments")


def admin_login_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The console login table built by the nightly merge job (month partitions, run log)."""
    return merge_table_job(spark, base_dir, "admin_logins")


def app_login_append_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app login table built append-only by the nightly job (run log)."""
    return merge_table_job(spark, base_dir, "app_logins")


def tombstone_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trip table after the nightly merges with every stored tombstone applied: the
    tombstone table is upserted (newest ``updated_at`` per trip id) and trips are only flagged,
    never removed."""
    warehouse = fresh_path(spark, "tombstones")
    for end, chosen in _initial_and_nightly(*_extract_range(spark, base_dir, ["trips", "trip_tombstones"])):
        key, columns, part, _ = SOURCE_TABLES["trips"]
        trips = read_table(spark, base_dir, "trips").where(chosen)
        upsert_table(spark, trips, f"{warehouse}/trips", f"{warehouse}/run_log", key, list(columns), end,
                     "merge_trips", _partition_expr(part), sort_by=STORED_ORDER["trips"])
        tomb = read_table(spark, base_dir, "trip_tombstones").where(chosen)
        upsert_table(spark, tomb, f"{warehouse}/trip_tombstones", f"{warehouse}/run_log", "trip_id",
                     list(TOMBSTONE_COLUMNS), end, "merge_trip_tombstones")
        if path_exists(spark, f"{warehouse}/trip_tombstones"):
            mark_tombstones(spark, spark.read.parquet(f"{warehouse}/trip_tombstones"), f"{warehouse}/trips",
                            f"{warehouse}/run_log", end, sort_by=STORED_ORDER["trips"])
    return spark.read.parquet(f"{warehouse}/trips").select(*TRIP_COLUMNS)


def source_daily_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial load of all extracts but the last day, then the nightly merge of the last day;
    returns the last run's per-table log (affected rows). The first load starts at the oldest
    extract of any table, since companies and users are older than their first trip."""
    warehouse = fresh_path(spark, "source")
    for day, chosen in _initial_and_nightly(*_extract_range(spark, base_dir, [*SOURCE_TABLES, "trip_tombstones"])):
        log = _merge_source(spark, base_dir, warehouse, day, chosen)
    return log


def sync_overrides(spark: SparkSession, declared: DataFrame, table: str) -> DataFrame:
    """Make the stored override table equal ``declared``: insert, update and delete.

    Returns the action per code (insert, update, delete, keep). Declared lists are small (one
    row per manual decision), so the comparison is a plain full join.
    """
    cols = ["company_code", "override", "reason", "decided_by", "decided_on", "updated_at"]
    want = declared.select(*cols)
    if path_exists(spark, table):
        have = spark.read.parquet(table).select(*cols)
    else:
        have = spark.createDataFrame([], want.schema)
    w = want.select(*[F.col(c).alias(f"w_{c}") for c in cols])
    h = have.select(*[F.col(c).alias(f"h_{c}") for c in cols])
    j = w.join(h, F.col("w_company_code") == F.col("h_company_code"), "full")
    same = F.lit(True)
    for c in cols[1:]:
        same = same & F.col(f"w_{c}").eqNullSafe(F.col(f"h_{c}"))
    action = (F.when(F.col("h_company_code").isNull(), "insert").when(F.col("w_company_code").isNull(), "delete")
              .when(same, "keep").otherwise("update"))
    actions = j.select(F.coalesce("w_company_code", "h_company_code").alias("company_code"), action.alias("action"))
    staging = fresh_path(spark, "override_staging")
    actions.write.mode("overwrite").parquet(f"{staging}/actions")
    want.write.mode("overwrite").parquet(f"{staging}/declared")
    spark.read.parquet(f"{staging}/declared").write.mode("overwrite").parquet(table)
    return spark.read.parquet(f"{staging}/actions")


def override_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the declared override list into a new stored table; returns the actions."""
    table = fresh_path(spark, "account_overrides")
    return sync_overrides(spark, read_table(spark, base_dir, "account_overrides"), table)


def coerce_lenient(landing: DataFrame) -> DataFrame:
    """Annual-load casts: values that do not cast become NULL; numeric flags are ``x = 1``."""
    from tallyline.functions.dates import parse_datetime
    from tallyline.schemas import SNAPSHOT_COUNTERS, SNAPSHOT_DATETIMES, SNAPSHOT_DISTANCES, SNAPSHOT_FLAGS

    renames = {"license_count": "license_type", "last_trip_distance": "last_trip_day_distance"}
    cols = []
    for name in SNAPSHOT_COLUMNS:
        src_col = F.col(renames.get(name, name))
        if name == "snapshot_date":
            expr = src_col.try_cast("date")
        elif name == "upload_date":
            expr = F.col("dt").try_cast("date")
        elif name in SNAPSHOT_DATETIMES:
            expr = parse_datetime(src_col.cast("string"))
        elif name in SNAPSHOT_COUNTERS:
            expr = src_col.try_cast("bigint")
        elif name in SNAPSHOT_DISTANCES:
            expr = F.round(src_col.try_cast("double"), 0).try_cast("bigint")
        elif name in SNAPSHOT_FLAGS:
            expr = src_col.try_cast("double") == 1.0
        else:
            expr = src_col.cast("string")
        cols.append(expr.alias(name))
    return landing.select(*cols)


def annual_rows(landing: DataFrame, year: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per account that signed up in ``year`` (its latest row), with attribution,
    contract, usage and size fields; the annual load skips name normalisation."""
    rows = coerce_lenient(landing).where(F.col("company_code").isNotNull() & F.col("snapshot_date").isNotNull())
    latest = latest_per_account(rows).where(F.year("signup_date") == year)
    out = acc.with_size_segments(acc.with_usage(acc.with_annual_contract(acc.with_plan(acc.with_attribution(latest, rules)))))
    return out.withColumn("avg_distance_per_user", F.try_divide(F.col("total_distance").cast("double"), F.col("user_count"))) \
        .withColumn("signup_year", F.lit(year)).withColumn(
            "is_test_account", F.coalesce(F.col("company_name").contains("테스트"), F.lit(False)))


def annual_signup_load(spark: SparkSession, base_dir: str, year: int | None = None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the yearly signup table and the all-column detail table; return the yearly table."""
    landing = read_table(spark, base_dir, "account_snapshots")
    if year is None:
        year = landing.agg(F.max("snapshot_date")).first()[0][:4]
    year = int(year)
    root = fresh_path(spark, f"annual_{year}")
    yearly = annual_rows(landing, year, rules)
    write_table(yearly, f"{root}/signups")
    detail = coerce_lenient(landing).where(F.year("signup_date") == year)
    write_table(detail, f"{root}/signup_detail", partition_by=["snapshot_date"])
    return spark.read.parquet(f"{root}/signups")


def company_daily_rows(spark: SparkSession, base_dir: str, first_day: date = date(2024, 1, 1),
                       last_day: date | None = None) -> DataFrame:
    """Every (date, company) from ``first_day`` to the last trip date: current attributes plus
    activity accumulated up to that date.

    Events are first aggregated per (company, day) — days before ``first_day`` are folded into
    it — then running totals over a per-company day window fill the calendar, so the work grows
    with companies x days, never with events x days.
    """
    companies = src.company_version_merge(spark, base_dir).select("company_seq", "plan_level", "enabled_state", "is_withdrawn")
    facts = src.trip_facts(spark, base_dir)
    users = src.user_version_merge(spark, base_dir)
    start = F.lit(first_day).cast("date")

    def daily(df: DataFrame, day: str, **aggs) -> DataFrame:
        # Events without a date are not "on or before" any date, so they never count.
        return df.where(F.col("company_seq").isNotNull() & F.col(day).isNotNull()) \
            .withColumn("_day", F.greatest(F.col(day), start)) \
            .groupBy("company_seq", "_day").agg(*[v.alias(k) for k, v in aggs.items()])

    trips = daily(facts.where(F.col("is_countable")), "trip_date",
                  t_n=F.count(F.lit(1)), t_dist=F.sum(F.coalesce(F.col("distance"), F.lit(0))),
                  t_admin=F.count_if(F.col("actor") == "admin"), t_member=F.count_if(F.col("actor") == "member"),
                  t_first=F.min("trip_date"), t_last=F.max("trip_date"))
    admin = src.admin_login_version_merge(spark, base_dir).where(F.col("is_success")) \
        .withColumn("_d", F.to_date("created_at"))
    a = daily(admin, "_d", a_n=F.count(F.lit(1)))
    app = co.app_logins_by_company(src.app_login_append(spark, base_dir), users).withColumn("_d", F.to_date("created_at"))
    p_app = daily(app, "_d", app_n=F.count(F.lit(1)))
    pay = src.payment_ledger(spark, base_dir).where(F.col("result") == "success")
    p = daily(pay, "event_date", p_n=F.count(F.lit(1)), p_amt=F.sum("net_amount"),
              p_first=F.min("event_date"), p_last=F.max("event_date"))
    events = trips.join(a, ["company_seq", "_day"], "full").join(p_app, ["company_seq", "_day"], "full") \
        .join(p, ["company_seq", "_day"], "full")
    # The calendar comes from a one-row aggregate, so the job stays lazy; it is bounded by the
    # number of days and broadcast to every company.
    if last_day is not None:
        bound = spark.range(1).select(F.lit(last_day).cast("date").alias("_last"))
    else:
        bound = facts.agg(F.max("trip_date").alias("_last"))
    days = bound.select(F.explode(F.sequence(start, F.col("_last"))).alias("_day"))
    spine = companies.crossJoin(F.broadcast(days))
    df = spine.join(events, ["company_seq", "_day"], "left")
    w = Window.partitionBy("company_seq").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)

    def running(col: str):
        return F.coalesce(F.sum(col).over(w), F.lit(0)).cast("long")

    return df.select(
        F.col("_day").alias("snapshot_date"), "company_seq", "plan_level", "enabled_state", "is_withdrawn",
        running("t_n").alias("trip_count_total"), running("t_dist").alias("trip_distance_total"),
        running("t_admin").alias("admin_trip_count"), running("t_member").alias("member_trip_count"),
        F.min("t_first").over(w).alias("first_trip_date"), F.max("t_last").over(w).alias("last_trip_date"),
        running("a_n").alias("admin_login_count"), running("app_n").alias("app_login_count"),
        running("p_n").alias("payment_count_total"), running("p_amt").alias("payment_amount_total"),
        F.min("p_first").over(w).alias("first_payment_date"), F.max("p_last").over(w).alias("last_payment_date"),
    )


def company_daily_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every (date, company) from 2024-01-01 with activity accumulated up to that date, one
    partition and one run-log row per date; returns the stored table."""
    root = fresh_path(spark, "company_daily")
    table, log = f"{root}/company_daily", f"{root}/run_log"
    with runlog.failures_logged(spark, log, date.today(), "company_daily", table):
        rows = company_daily_rows(spark, base_dir)
        write_table(rows, table, ["snapshot_date"])
        stored = spark.read.schema(rows.schema).parquet(table).select(*rows.columns)
        zero = F.lit(0).cast("long")
        runlog.append_runs(stored.groupBy(F.col("snapshot_date").alias("target_date")).agg(F.count("*").alias("inserted_rows"))
                           .withColumn("updated_rows", zero).withColumn("rejected_rows", zero), log, "company_daily", table)
    return stored


def company_day_rows(spark: SparkSession, base_dir: str, day: date) -> DataFrame:
    """One date of the company snapshot with current users, departments and contract beside the activity up to it."""
    activity = company_daily_rows(spark, base_dir, first_day=day, last_day=day)
    users = co.user_summary(src.company_version_merge(spark, base_dir), src.user_version_merge(spark, base_dir),
                            src.payment_version_merge(spark, base_dir), F.lit(None).cast("timestamp_ntz"))
    user_counts = ["user_count_total", "active_count", "pending_count", "withdrawn_count", "admin_count", "member_active_count"]
    departments = health.company_onboarding_health(spark, base_dir).select("company_seq", "department_count")
    contracts = health.company_contract_state(spark, base_dir, day).select(
        "company_seq", "is_auto_pay", "contract_end_date", "days_to_contract_end")
    attributes = ["snapshot_date", "company_seq", "plan_level", "enabled_state", "is_withdrawn"]
    return activity.join(users.select("company_seq", *user_counts), "company_seq").join(departments, "company_seq") \
        .join(contracts, "company_seq").select(
            *attributes, *user_counts, "department_count", "is_auto_pay", "contract_end_date", "days_to_contract_end",
            *[c for c in activity.columns if c not in attributes])


def write_company_day(spark: SparkSession, base_dir: str, table: str, log_path: str, day: date) -> None:
    """Replace the ``snapshot_date = day`` partition with a full recompute for that date, and log it."""
    with runlog.failures_logged(spark, log_path, day, "company_daily", table):
        rows = src.materialize(spark, company_day_rows(spark, base_dir, day), "company_day")
        written = rows.count()
        emptied = [] if written else [partition_folder("snapshot_date", day)]
        overwrite_partitions(spark, rows, table, ["snapshot_date"], emptied)
        runlog.append(spark, log_path, [runlog.entry(day, "company_daily", table, "SUCCESS" if written else "EMPTY", written)])


def company_snapshot_day(spark: SparkSession, base_dir: str, day: date = date(2026, 9, 30)) -> DataFrame:
    """Store one day of the company snapshot in a new table and return that partition."""
    root = fresh_path(spark, "company_day")
    write_company_day(spark, base_dir, f"{root}/company_daily", f"{root}/run_log", day)
    stored = spark.read.parquet(f"{root}/company_daily").where(F.col("snapshot_date") == F.lit(day))
    return stored.select("snapshot_date", *[c for c in stored.columns if c != "snapshot_date"])
