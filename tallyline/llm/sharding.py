"""Shuffling a corpus into training shards in two passes.

Pass one scatters the rows over buckets that fit in a task's memory, by seeded hashes of their
key. Pass two puts each bucket into a random order of its own (a Fisher-Yates shuffle) and hands
it on, so the corpus is never sorted as a whole. The key and the number of shards alone decide
where a row goes: each shard draws a hash for the key and the highest draw wins. With one more
shard a row therefore either stays or moves to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sources.tables import read_table


@dataclass(frozen=True)
class Shuffle:
    """shards: number of output shards. bucket_bytes: about how much text one task shuffles at once."""

    shards: int = 16
    bucket_bytes: int = 16 << 20
    seed: int = 7


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose hash for the key is highest; NULL keys all go to one shard."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.struct(F.xxhash64(key, F.lit(seed), s).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def _shuffled(rows: pa.Table, seed: int) -> pa.Table:
    """One bucket in random order; its position there is the last column."""
    random = np.random.Generator(np.random.PCG64([seed, rows.column("_bucket")[0].as_py()]))
    return rows.take(pa.array(random.permutation(len(rows)))).append_column("_position", pa.array(np.arange(len(rows))))


def shuffle_buckets(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket to the same rows with each bucket in a random order; holds one bucket at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column("_bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if high > low:
                if held and held[0].column("_bucket")[0].as_py() != bucket[low]:
                    yield from _shuffled(pa.Table.from_batches(held), seed).to_batches(max_chunksize=5000)
                    held = []
                held.append(batch.slice(low, high - low))
    if held:
        yield from _shuffled(pa.Table.from_batches(held), seed).to_batches(max_chunksize=5000)


def shuffle_into_shards(documents: DataFrame, key: str = "doc_id", text_column: str = "text",
                        shuffle: Shuffle = Shuffle()) -> DataFrame:
    """The rows with shard (0 to shards - 1) and slot, the row's place in its shard, without gaps from 0.

    All columns stay; columns named shard or slot are replaced. The result is the same for the
    same rows however they are partitioned. Rows with a NULL key, and rows that repeat one,
    share a shard but not a bucket unless they are equal throughout. An empty table gives none.
    """
    rows = documents.drop("shard", "slot")
    columns = rows.columns
    text_bytes = F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)) + 1
    total = rows.agg(F.sum(text_bytes)).first()[0] or 0
    per_shard = max(1, -(-total // (shuffle.shards * shuffle.bucket_bytes)))
    place = F.pmod(F.xxhash64(F.lit(shuffle.seed + 1), key, text_column), F.lit(per_shard))
    dealt = rows.withColumn("shard", shard_of(F.col(key), shuffle.shards, shuffle.seed)) \
        .withColumn("_bucket", F.col("shard") * F.lit(per_shard) + place)
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("n")
    offsets = dealt.groupBy("shard", "_bucket").agg(F.count("*").alias("n")).select("_bucket", before.alias("_before"))

    seed = shuffle.seed
    ordered = dealt.repartition("_bucket").sortWithinPartitions("_bucket", key, F.xxhash64(*columns))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields) + ", _position long"
    mixed = ordered.mapInArrow(lambda batches: shuffle_buckets(batches, seed), schema)
    return mixed.join(offsets, "_bucket").select(*columns, "shard", (F.col("_before") + F.col("_position")).alias("slot"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order within each file."""
    shuffled.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document in a 16-way shuffle, with its size, a checksum of its text
    and the shard it would have if there were 17."""
    shuffle = Shuffle()
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_table(spark, base_dir, "documents"), shuffle=shuffle).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), shuffle.shards + 1, shuffle.seed).alias("grown_shard"))
