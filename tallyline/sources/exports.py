"""Payment exports that people save by hand: one CSV file for each week."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_COLUMNS = {"payment_id": "bigint", "company_name": "string", "state": "string", "paid_at": "timestamp_ntz", "amount": "bigint"}
CSV = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
DAY_IN_PATH = r"(\d{4}-\d{2}-\d{2})(?!.*\d{4}-\d{2}-\d{2})"


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by the column names in their first line. There is one file a week, so the list is short."""
    lines = spark.read.text(folder, wholetext=True, recursiveFileLookup=True) \
        .select(F.col("_metadata.file_path").alias("path"), F.regexp_extract("value", r"^\x{FEFF}?([^\r\n]*)", 1).alias("line"))
    out: dict[tuple[str, ...], list[str]] = {}
    for row in lines.collect():
        names = tuple(name.strip('" ').lower() for name in row["line"].split(","))
        if missing := [c for c in EXPORT_COLUMNS if c not in names]:
            raise ValueError(f"{row['path']} has no column {', '.join(missing)}")
        out.setdefault(names, []).append(unquote(row["path"]))
    return out


def read_payment_exports(spark: SparkSession, folder: str, rejected_path: str) -> DataFrame:
    """All lines of the exports in a folder, typed, with week_start, the last day named in the file's path.

    Columns may stand in any order and be more than needed; a file that lacks one fails the read. A text that doesn't fit its
    column's type becomes NULL and the column is named in rejected_columns; the line's other values stay. A line with too
    few or too many fields has all columns named. Such lines are also written to rejected_path with their texts as they were. An empty field is NULL.
    """
    lines = None
    for names, paths in _files_by_header(spark, folder).items():
        schema = ", ".join([*(f"`{name}` string" for name in names), "_line string"])
        part = spark.read.options(**CSV, columnNameOfCorruptRecord="_line").schema(schema).csv(paths) \
            .select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS], "_line", F.col("_metadata.file_path").alias("_path"))
        lines = part if lines is None else lines.unionByName(part)
    if lines is None:
        lines = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*EXPORT_COLUMNS, "_line", "_path"]))
    bad = F.concat_ws(",", *[F.when(F.col("_line").isNotNull() | (F.col(c).isNotNull() & F.col(c).try_cast(kind).isNull()), F.lit(c))
                             for c, kind in EXPORT_COLUMNS.items()])
    lines = lines.withColumn("rejected_columns", F.nullif(bad, F.lit(""))).withColumn("week_start", F.regexp_extract("_path", DAY_IN_PATH, 1).try_cast("date"))
    lines.where("rejected_columns is not null").write.mode("append").parquet(rejected_path)
    return lines.select("week_start", *[F.col(c).try_cast(kind).alias(c) for c, kind in EXPORT_COLUMNS.items()], "rejected_columns")
