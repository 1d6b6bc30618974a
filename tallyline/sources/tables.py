"""Reading the raw inputs: landing uploads, change extracts and side inputs.

Every input is a Parquet dataset under one base folder, ``<base>/<table>.parquet``; a dataset
may be a single file or a folder partitioned by ``dt``. Landing reads require a date bound so
the scan is pruned to the requested uploads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_REUSED: ContextVar[dict[str, str]] = ContextVar("reused", default={})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one whole input table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_landing(spark: SparkSession, path: str, start: date | str, end: date | str) -> DataFrame:
    """Read the uploads with ``start <= dt <= end``; an unbounded range is refused.

    The bound is a filter on ``dt``: partition pruning for a ``dt=`` layout, row-group
    skipping for a flat file.
    """
    if start is None or end is None:
        raise ValueError("a landing read needs both a first and a last upload date")
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    return spark.read.parquet(path).where(F.col("dt").between(start_d, end_d))


def dt_range(df: DataFrame) -> tuple[date, date]:
    """First and last upload date of a landing dataset (a two-value aggregate)."""
    row = df.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    return row["lo"], row["hi"]


def in_calendar(day: Column) -> Column:
    """A date that Python can hold: Spark's dates reach further, and a broken one (year -290308) becomes the nearest."""
    first, last = (F.lit(d.isoformat()).cast("date") for d in (date.min, date.max))
    return F.when(day < first, first).when(day > last, last).otherwise(day)


def extract_range(*tables: DataFrame) -> tuple[date, date]:
    """First and last extract date over all tables, within Python's calendar."""
    days = reduce(DataFrame.unionAll, [t.select("dt") for t in tables])
    return tuple(days.agg(in_calendar(F.min("dt")), in_calendar(F.max("dt"))).first())


@contextmanager
def reusing(**paths: str) -> Iterator[None]:
    """Within the block, reports built by this thread read these stored tables (name to path) and don't derive them anew."""
    token = _REUSED.set(_REUSED.get() | paths)
    try:
        yield
    finally:
        _REUSED.reset(token)


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """A table that is already written, when a ``reusing`` block or the session names its path, the session in
    ``tallyline.table.<name>`` (for example ``tallyline.table.snapshots``); else None.

    Reports then read the stored table, with column and partition pruning, instead of
    re-deriving it from the raw uploads or extracts.
    """
    path = _REUSED.get().get(name) or spark.conf.get(f"tallyline.table.{name}", None)
    return spark.read.parquet(path) if path else None
