"""Change extraction from the product database and side-input readers.

``extract_changes`` takes any source DataFrame (for example ``read_jdbc_source``, so that the bound is
pushed to the database and read in parallel key ranges), keeps rows changed in ``[start, end)`` and writes them as one ``dt=`` landing folder.
``standardize_source`` applies the column rules every extract goes through.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.sources.writers import arranged


def changed_between(source: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= column < end``; a missing bound leaves that side open (full mode)."""
    out = source
    if start is not None:
        out = out.where(F.col(column) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(column) < F.lit(end))
    return out


def extract_changes(source: DataFrame, column: str, start, end, landing_path: str, extract_date: date, slice_by: str | None = None) -> int:
    """Write the rows changed in ``[start, end)`` under ``landing_path/dt=<extract_date>``.

    The folder of that date is replaced as a whole, so rerunning an extract never duplicates it. slice_by is a date column; rows
    are then written in a folder for each of its years, ``<slice_by>_year``. Returns the number of rows written.
    """
    folder = f"{landing_path.rstrip('/')}/dt={extract_date}"
    rows, slices = changed_between(source, column, start, end), []
    if slice_by:
        slices = [f"{slice_by}_year"]
        rows = arranged(rows.withColumn(slices[0], F.year(slice_by)), slices)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*slices).parquet(folder)
    return source.sparkSession.read.schema(rows.schema).parquet(folder).count()


def even_ranges(histogram: list[tuple[int, int]], partitions: int) -> list[tuple[int | None, int | None]]:
    """Ranges low <= key < high of about equal row counts, from the rows of each stretch of keys: (its first key, rows).
    The first range has no low end and the last no high end, so that new keys aren't lost."""
    histogram = sorted(histogram)
    wanted = sum(n for _, n in histogram) / max(partitions, 1)
    cuts, held = [], 0
    for low, n in histogram:
        if held and held + n / 2 > wanted * (len(cuts) + 1) and len(cuts) < partitions - 1:
            cuts.append(low)
        held += n
    return list(zip([None, *cuts], [*cuts, None], strict=True))


def range_condition(column: str, low: int | None, high: int | None) -> str:
    """SQL condition of one range; rows without a key belong to the first."""
    parts = [f"{column} >= {low}"] * (low is not None) + [f"{column} < {high}"] * (high is not None)
    condition = " AND ".join(parts) or "1 = 1"
    return f"({condition}) OR {column} IS NULL" if low is None and high is not None else condition


def read_jdbc_source(spark: SparkSession, url: str, table: str, key: str, partitions: int, stretch: int = 100_000,
                     properties: dict | None = None) -> DataFrame:
    """A database table read in parallel key ranges; filters applied afterwards are pushed to the database.

    The database first counts the rows of each stretch of keys, so that ranges hold equally many rows, however the keys are spread.
    """
    first = f"FLOOR({key} / {stretch}) * {stretch}"
    counts = spark.read.jdbc(url, f"(SELECT {first} AS low, COUNT(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {first}) h", properties=properties or {})
    ranges = even_ranges([(int(r["low"]), int(r["n"])) for r in counts.collect()], partitions)
    return spark.read.jdbc(url, table, predicates=[range_condition(key, *r) for r in ranges], properties=properties or {})


def snake_case(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    return re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()


@dataclass(frozen=True)
class SourceSpec:
    """Column rules of one extracted table."""

    keep: tuple[str, ...]
    yes_no: tuple[str, ...] = ()
    zero_one: tuple[str, ...] = ()
    inverted: tuple[str, ...] = ()
    email_domain: tuple[str, ...] = ()
    two_words: tuple[str, ...] = ()
    renames: dict = field(default_factory=dict)


def standardize_source(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Allow-listed columns with snake_case names; Y/N and 0/1 flags as booleans (NULL kept),
    inverted flags negated, e-mail addresses cut to their domain and addresses to their first
    two words. Columns not listed (personal fields) are dropped."""
    cols = []
    for name in spec.keep:
        c = F.col(name)
        if name in spec.yes_no:
            c = F.when(F.upper(c) == "Y", True).when(F.upper(c) == "N", False)
        elif name in spec.zero_one:
            c = F.when(c.cast("int") == 1, True).when(c.cast("int") == 0, False)
        if name in spec.inverted:
            c = ~c
        if name in spec.email_domain:
            c = F.nullif(F.lower(F.substring_index(c, "@", -1)), F.lit(""))
            c = F.when(F.col(name).contains("@"), c)
        if name in spec.two_words:
            c = F.nullif(F.substring_index(F.trim(F.regexp_replace(F.col(name), r"\s+", " ")), " ", 2), F.lit(""))
        cols.append(c.alias(spec.renames.get(name, snake_case(name))))
    return df.select(*cols)


def read_side_input_csv(spark: SparkSession, path: str, schema: StructType, required: list[str] | None = None) -> DataFrame:
    """A side input exported as CSV (header row, quoted commas, optional byte-order mark).

    Header names are matched by name; a missing required column fails the read.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    renamed = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    missing = [c for c in (required or schema.fieldNames()) if c not in renamed.columns]
    if missing:
        raise ValueError(f"side input {path} is missing columns: {missing}")
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in renamed.columns
                            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
