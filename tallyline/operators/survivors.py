"""Duplicate-account survivor rule and the company-key grouping.

Within a group of accounts judged to be one company:

1. with two or more paid accounts, every account is kept;
2. with exactly one, it is kept together with unpaid accounts still actively driving
   (``trip_count_recent_2w`` at or above a threshold);
3. with none, only the best account is kept: most vehicles, trips, distance, users, then the
   smallest code.

Overrides: ``exclude`` forces exclusion, ``keep`` clears a duplicate exclusion only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.operators.ranking import rank_in_groups

NULL_GROUP = " "

def rank_order() -> list[Column]:
    """Best account first: vehicles, trips, distance, users (descending, NULLs last), then code."""
    return [
        F.col("vehicle_count").desc_nulls_last(),
        F.col("trip_count_total").desc_nulls_last(),
        F.col("total_distance").desc_nulls_last(),
        F.col("user_count").desc_nulls_last(),
        F.col("company_code").asc_nulls_last(),
    ]


def with_group_evidence(df: DataFrame, group_cols: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``group_size``, ``paid_count`` and ``keep_rank`` for the groups of ``group_cols``.

    NULL group values form one group (mapped to a sentinel). The rank and the group counts come
    from the skew-aware ranking operator, so one very large group (for instance every account
    with no usable name) does not end up in a single task.
    """
    sentinel = [c for c in group_cols if df.schema[c].dataType.simpleString() == "string"]
    keyed = df
    for c in sentinel:
        # Normalised names never contain whitespace, so a single space cannot collide.
        keyed = keyed.withColumn(f"_g_{c}", F.coalesce(F.col(c), F.lit(NULL_GROUP)))
    gcols = [f"_g_{c}" if c in sentinel else c for c in group_cols]
    ranked = rank_in_groups(
        keyed, gcols, rank_order(), "keep_rank", rules.hot_group_rows,
        aggregates={
            "group_size": F.count(F.lit(1)),
            "paid_count": F.sum(F.col("is_paid").cast("long")),
        },
    )
    return ranked.drop(*[f"_g_{c}" for c in sentinel])


def keep_flag(rules: Rules = DEFAULT_RULES) -> Column:
    active_free = F.coalesce(F.col("trip_count_recent_2w") >= rules.active_free_recent_trips, F.lit(False))
    return (
        F.when(F.col("paid_count") >= 2, F.lit(True))
        .when(F.col("paid_count") == 1, F.coalesce(F.col("is_paid"), F.lit(False)) | active_free)
        .otherwise(F.col("keep_rank") == 1)
    )


def exclude_flag(override: Column) -> Column:
    return (
        F.when(override == "exclude", F.lit(True))
        .when(override == "keep", F.lit(False))
        .otherwise(~F.col("duplicate_keep_flag"))
    )


def resolve_survivors(df: DataFrame, group_cols: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Applies the survivor rule within ``group_cols``; NULL group values form one group.

    ``df`` needs ``is_paid``, the ranking counters, ``trip_count_recent_2w`` and ``manual_override``.
    """
    out = with_group_evidence(df, group_cols, rules)
    return (
        out.withColumn("duplicate_keep_flag", keep_flag(rules))
        .withColumn("duplicate_exclude_flag", exclude_flag(F.col("manual_override")))
    )


def company_key(df: DataFrame) -> DataFrame:
    """``C:`` + registration number, else NULL for a generic, NULL or empty name, else ``N:`` + name."""
    name = F.col("company_name_norm")
    no_name = F.col("is_generic_name") | name.isNull() | (name == "")
    return (
        df.withColumn(
            "company_key",
            F.when(F.col("corporate_number_norm").isNotNull(), F.concat(F.lit("C:"), F.col("corporate_number_norm")))
            .when(no_name, F.lit(None).cast("string"))
            .otherwise(F.concat(F.lit("N:"), name)),
        )
        .withColumn(
            "key_source",
            F.when(F.col("corporate_number_norm").isNotNull(), "corp_no").when(no_name, "none").otherwise("name"),
        )
    )


def resolve_keyed(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Survivor rule within ``(snapshot_date, company_key)``; NULL keys are never grouped.

    A NULL key is replaced by a per-account surrogate before grouping, so accounts without a
    usable key never form one hot group.
    """
    grouping = F.coalesce(F.col("company_key"), F.concat(F.lit("#"), F.col("company_code")))
    keyed = df.withColumn("_gkey", grouping)
    out = with_group_evidence(keyed, ["snapshot_date", "_gkey"], rules)
    null_key = F.col("company_key").isNull()
    active = F.coalesce(F.col("is_paid"), F.lit(False)) | F.coalesce(
        F.col("trip_count_recent_2w") >= rules.active_free_recent_trips, F.lit(False))
    exclude = (
        F.when(null_key | (F.col("group_size") == 1), F.lit(False))
        .when(F.col("paid_count") >= 2, F.lit(False))
        .when(F.col("paid_count") == 1, ~active)
        .otherwise(F.col("keep_rank") > 1)
    )
    return (
        out.withColumn("account_count", F.col("group_size"))
        .withColumn("paid_count", F.when(null_key, F.lit(0).cast("long")).otherwise(F.col("paid_count")))
        .withColumn("duplicate_exclude_flag", exclude)
        .drop("_gkey")
    )
