"""Linking accounts into companies and classifying signups against earlier accounts.

Accounts are vertices; a shared registration number, a shared name together with a shared
console login id, and a human "same company" decision are edges. Components are found with the
alternating large-star / small-star rounds of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014): each round is a few joins and aggregates over the edge list, the
number of rounds grows with the log of the component size, and each round's edges are
checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import days_between
from tallyline.functions.text import regex_trim
from tallyline.operators.hot_join import join_within_groups
from tallyline.session import work_root

EXPORT_COLUMNS = ("row_no", "signup_at", "company_name", "company_code", "login_id", "signup_type")
DEVICE_TYPES = {"PC": "PC", "PC(데모)": "PC", "Mobile": "mobile", "AOS": "AOS", "iOS": "iOS"}


def clean_admin_export(export: DataFrame) -> DataFrame:
    """One current row per account code (the latest line wins), with a normalised login id and
    a device type. Fails when an expected column is missing."""
    missing = [c for c in EXPORT_COLUMNS if c not in export.columns]
    if missing:
        raise ValueError(f"admin export is missing columns: {missing}")
    latest = export.where(F.col("company_code").isNotNull()).groupBy("company_code").agg(
        F.max_by(F.struct("company_name", "signup_at", "login_id", "signup_type"), F.col("row_no")).alias("_r"))
    device = F.lit("unknown")
    for raw, kind in reversed(list(DEVICE_TYPES.items())):
        device = F.when(F.col("_r.signup_type") == raw, kind).otherwise(device)
    login = F.lower(regex_trim(F.col("_r.login_id")))
    return latest.select(
        "company_code",
        F.col("_r.company_name").alias("company_name"),
        F.col("_r.signup_at").alias("signup_at"),
        F.nullif(login, F.lit("")).alias("login_id"),
        device.alias("device_type"),
    )


def star_edges(df: DataFrame, keys: list[str]) -> DataFrame:
    """Edges linking every account to the smallest account sharing ``keys`` (linear, not pairwise)."""
    group_min = df.groupBy(*keys).agg(F.min("company_code").alias("_min"))
    return df.join(group_min, keys).where(F.col("company_code") != F.col("_min")).select(
        F.col("company_code").alias("u"), F.col("_min").alias("v"))


def _both_ends(first: Column, second: Column) -> Column:
    """Two rows (u, v) from one, in a single pass over the edges."""
    return F.inline(F.array(first, second))


def _edge(u: str, v: str) -> Column:
    return F.struct(F.col(u).alias("u"), F.col(v).alias("v"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex (edges stored smaller
    first): no vertex is the larger end of two edges, or both a larger and a smaller end. Such a
    graph is a fixed point of both star operations, so the rounds have converged."""
    roles = edges.select(_both_ends(F.struct(F.col("u").alias("n"), F.lit(1).alias("small"), F.lit(0).alias("big")),
                                    F.struct(F.col("v").alias("n"), F.lit(0).alias("small"), F.lit(1).alias("big"))))
    bad = roles.groupBy("n").agg(F.sum("small").alias("s"), F.sum("big").alias("b")) \
        .where((F.col("b") > 1) | ((F.col("b") >= 1) & (F.col("s") >= 1)))
    return bad.limit(1).count() == 0


def _tied_to_lowest(edges: DataFrame) -> DataFrame:
    """(u, v, low) for each edge, low being the smallest vertex among u and all that it has an edge to."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return edges.join(lowest, "u")


def component_stars(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """The components of a graph as stars: (u, v) for each vertex v but the smallest of its component, which is u.

    ``edges`` (``u``, ``v``) is worked out once. Raises if the rounds do not converge within ``max_rounds``.
    """
    work_root(edges.sparkSession)
    e = edges.where(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")) \
        .distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        # Large star: every neighbour above u is re-attached to the smallest node around u.
        large = _tied_to_lowest(e.select(_both_ends(_edge("u", "v"), _edge("v", "u")))).where(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
        # Small star: u and its smaller neighbours, which are all that it has here, are attached to the smallest of them.
        e = _tied_to_lowest(large).select(_both_ends(_edge("low", "v"), _edge("low", "u"))).where(F.col("u") != F.col("v")) \
            .distinct().checkpoint(eager=True)
    if _is_star_forest(e):
        return e
    raise RuntimeError(f"account linking did not converge within {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component id (the smallest vertex) of every vertex; ``edges`` has columns ``u``, ``v``.

    Raises if the rounds do not converge within ``max_rounds``.
    """
    parent = component_stars(edges, max_rounds).select(F.col("v").alias("_leaf"), F.col("u").alias("_root"))
    return vertices.join(parent, vertices["company_code"] == parent["_leaf"], "left").select(
        "company_code", F.coalesce(F.col("_root"), F.col("company_code")).alias("component_id"))


def link_accounts(population: DataFrame, export: DataFrame, decisions: DataFrame) -> DataFrame:
    """Component of every account of ``population`` (needs company_code, company_name_norm,
    corporate_number_norm), with ``component_size``."""
    accounts = population.select("company_code", "company_name_norm", "corporate_number_norm") \
        .join(export.select("company_code", "login_id"), "company_code", "left")
    by_number = star_edges(accounts.where(F.col("corporate_number_norm").isNotNull()), ["corporate_number_norm"])
    by_login = star_edges(
        accounts.where((F.col("company_name_norm") != "") & F.col("login_id").isNotNull()),
        ["company_name_norm", "login_id"])
    codes = accounts.select("company_code")
    same = decisions.where(F.col("answer") == "same").select(F.col("new_code").alias("u"), F.col("prior_code").alias("v")) \
        .join(codes.withColumnRenamed("company_code", "u"), "u", "left_semi") \
        .join(codes.withColumnRenamed("company_code", "v"), "v", "left_semi")
    comps = connected_components(codes, by_number.unionByName(by_login).unionByName(same.select("u", "v")))
    size = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(size, "component_id").select("company_code", "component_id", "component_size")


def review_candidates(population: DataFrame, components: DataFrame, export: DataFrame,
                      decisions: DataFrame, new_since=None, new_until=None, part_rows: int = 20_000) -> DataFrame:
    """Same-name account pairs, prior signup earlier, not linked, at most one with a number, undecided.

    ``new_since`` and ``new_until`` keep only newer accounts signed up between these dates (the
    weekly job reviews two weeks), so the name join grows with the period's signups. Names with
    over ``part_rows`` accounts are compared in parts, each in a task of its own.
    """
    acc = population.select("company_code", "company_name", "company_name_norm", "corporate_number_norm",
                            F.col("signup_date").alias("_signup")) \
        .join(components.select("company_code", "component_id"), "company_code") \
        .join(export.select("company_code", "login_id"), "company_code", "left") \
        .where(F.col("company_name_norm").isNotNull() & (F.col("company_name_norm") != ""))
    new = acc.select(*[F.col(c).alias(f"n_{c}") for c in acc.columns])
    if new_since is not None:
        new = new.where(F.to_date("n__signup") >= F.lit(new_since).cast("date"))
    if new_until is not None:
        new = new.where(F.to_date("n__signup") <= F.lit(new_until).cast("date"))
    old = acc.select(*[F.col(c).alias(f"p_{c}") for c in acc.columns])
    pairs = join_within_groups(new, old, "n_company_name_norm", "p_company_name_norm", "n_company_code", "p_company_code", part_rows).where(
        (F.col("p__signup") < F.col("n__signup"))
        & (F.col("n_component_id") != F.col("p_component_id"))
        & ~(F.col("n_corporate_number_norm").isNotNull() & F.col("p_corporate_number_norm").isNotNull())
    )
    decided = decisions.where(F.col("new_code").isNotNull() & F.col("prior_code").isNotNull()).select(
        F.least("new_code", "prior_code").alias("_a"), F.greatest("new_code", "prior_code").alias("_b")).distinct()
    pairs = pairs.join(
        decided,
        (F.least("n_company_code", "p_company_code") == F.col("_a")) & (F.greatest("n_company_code", "p_company_code") == F.col("_b")),
        "left_anti")
    return pairs.select(
        F.col("n_company_code").alias("new_code"), F.col("p_company_code").alias("prior_code"),
        F.col("n_company_name").alias("new_name"), F.col("p_company_name").alias("prior_name"),
        F.col("n_login_id").alias("new_login_id"), F.col("p_login_id").alias("prior_login_id"),
        F.col("n_corporate_number_norm").isNotNull().alias("new_has_number"),
        F.col("p_corporate_number_norm").isNotNull().alias("prior_has_number"),
        F.to_date("n__signup").alias("new_signup_date"), F.to_date("p__signup").alias("prior_signup_date"),
    )


def prior_account_state(population: DataFrame, components: DataFrame, history: DataFrame,
                        floor_date=None, targets: DataFrame | None = None) -> DataFrame:
    """Each signup's strictly earlier same-company accounts, as they stood the day before it.

    ``history`` is the snapshot table with ``plan_detail``; the lookup is an equi-join on
    (account, date), exactly that day. ``floor_date`` clamps the lookup day from below.
    ``targets`` (codes) restricts the signups looked up, e.g. to a report's weeks, so the pair
    join grows with the period's signups rather than with every account.
    """
    acc = population.select("company_code", "signup_date").join(
        components.select("company_code", "component_id"), "company_code")
    tgt = acc if targets is None else acc.join(targets.select("company_code"), "company_code", "left_semi")
    tgt = tgt.select(F.col("company_code"), F.col("component_id"), F.col("signup_date").alias("_t_signup"))
    sib = acc.select(F.col("company_code").alias("prior_code"), F.col("component_id"),
                     F.col("signup_date").alias("prior_signup_at"))
    pairs = tgt.join(sib, "component_id").where(F.col("prior_signup_at") < F.col("_t_signup"))
    lookup = F.date_sub(F.to_date("_t_signup"), 1)
    if floor_date is not None:
        lookup = F.greatest(lookup, F.lit(floor_date).cast("date"))
    pairs = pairs.withColumn("lookup_date", lookup)
    state = history.select(
        F.col("company_code").alias("prior_code"), F.col("snapshot_date").alias("lookup_date"),
        F.col("plan_detail").alias("prior_plan_detail"),
        F.col("last_trip_date_start").alias("prior_last_trip_at"),
        F.col("pc_last_login_date").alias("prior_last_login_at"),
        F.col("trip_count_total").alias("_trips"), F.lit(True).alias("_found"))
    out = pairs.join(state, ["prior_code", "lookup_date"], "left")
    return out.select(
        "company_code", "prior_code", "lookup_date", "prior_signup_at", "prior_plan_detail",
        "prior_last_trip_at", "prior_last_login_at",
        F.when(F.col("_found").isNull(), F.lit(0).cast("long")).otherwise(F.col("_trips")).alias("prior_trip_count"),
        "_t_signup",
    )


def sibling_gaps(prior: DataFrame) -> DataFrame:
    """Adds each sibling's idle gap (days from its last activity before the signup to the signup)."""
    def before(c: str):
        return F.when(F.col(c) < F.col("_t_signup"), F.col(c))

    last = F.greatest(F.col("prior_signup_at"), before("prior_last_trip_at"), before("prior_last_login_at"))
    return prior.withColumn("gap", days_between(F.col("_t_signup"), last)) \
        .withColumn("sibling_paid", F.coalesce(F.col("prior_plan_detail").isin("plus", "premium"), F.lit(False)))


def classify_v4(population: DataFrame, prior: DataFrame, gap_days: int = 30) -> DataFrame:
    """new (no sibling), duplicate (a sibling paid or idle under ``gap_days``), else returning."""
    per = sibling_gaps(prior).groupBy("company_code").agg(
        F.count(F.lit(1)).alias("sibling_count"),
        F.min("gap").alias("min_gap"),
        F.bool_or("sibling_paid").alias("any_paid"),
    )
    df = population.select("company_code", F.to_date("signup_date").alias("signup_date")).join(per, "company_code", "left")
    kind = (
        F.when(F.col("sibling_count").isNull(), "new")
        .when(F.col("any_paid") | (F.col("min_gap") < gap_days), "duplicate")
        .otherwise("returning")
    )
    return df.select(
        "company_code", "signup_date", kind.alias("kind"),
        F.coalesce(F.col("sibling_count"), F.lit(0)).cast("long").alias("sibling_count"),
        F.col("min_gap").cast("int").alias("min_gap"),
        F.coalesce(F.col("any_paid"), F.lit(False)).alias("any_paid"),
    )


def classify_v3(keyed: DataFrame) -> DataFrame:
    """new / returning / duplicate from strictly earlier accounts with the same company key.

    A range frame over signup time (in microseconds, ending one before the current value) reads
    only strictly earlier accounts, replacing a self-join. NULL keys get a per-account key.
    """
    group = F.coalesce(F.col("company_key"), F.concat(F.lit("#"), F.col("company_code")))
    t = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("signup_date").cast("timestamp_ntz"))
    df = keyed.withColumn("_g", group).withColumn("_t", t)
    w = Window.partitionBy("_g").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("prior_count", F.count(F.lit(1)).over(w)) \
        .withColumn("_first_trip", F.min("first_trip_date_start").over(w))
    kind = (
        F.when(F.col("company_key").isNull() | (F.col("prior_count") == 0), "new")
        .when(F.col("_first_trip") < F.col("signup_date"), "returning")
        .otherwise("duplicate")
    )
    return df.select(
        "company_code", F.to_date("signup_date").alias("signup_date"), "company_key", kind.alias("kind"),
        F.when(F.col("company_key").isNull(), F.lit(0)).otherwise(F.col("prior_count")).cast("long").alias("prior_count"),
    )
