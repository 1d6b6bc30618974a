"""Mixing sources to target weights with DataFrame operations only.

Each source is cut into blocks of documents by hash. Its target in words becomes a quota of
blocks, drawn from a random order of its blocks, up to three times over. A splitting tree deals
the quotas to the output shards: at each node the blocks still together are divided at random
between the left and the right half of the shards, so each half gets a multivariate
hypergeometric draw of the sources and every shard the same number of blocks, give or take one.
The last block of a quota is cut at a hash value, so a source meets its target to about half a
document. Only counts per block are ever shuffled or sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import work_root
from tallyline.sources.tables import read_table

LARGEST_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Mix:
    """weights: given to the sources in code-point order, repeating, NULL last. share: words of the
    mix against those of the input. repeats: most times that a document is taken. blocks: blocks per
    source. piece_words: about how many words of a shard lie together in a task. broadcast_blocks: the block table is broadcast up to this many rows of under 200 bytes."""

    weights: tuple[int, ...] = (1, 2, 3)
    share: float = 1.0
    repeats: int = 3
    shards: int = 16
    blocks: int = 128
    piece_words: int = 1_000_000
    broadcast_blocks: int = 50_000
    seed: int = 23


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """(source, words) to the same with target, in words.

    Sources are filled by weight until they reach their limit. In the order of limit / weight the
    full ones come first, so one pass finds the level at which the rest share what remains.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    limited = sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(mix.weights))))) \
        .withColumn("limit", F.col("words") * F.lit(float(mix.repeats)))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    full_before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("words").over(everyone) * F.lit(mix.share) - full_before) / weight_left
    place = F.row_number().over(by_level)
    ranked = limited.withColumn("place", place).withColumn("level", level)
    first_open = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everyone)
    filled = ranked.withColumn("open", first_open)
    return filled.select("source", "words", F.when(F.col("place") >= F.col("open.place"), F.col("open.level") * F.col("weight"))
                         .otherwise(F.col("limit")).alias("target"))


def split_over_shards(units: DataFrame, mix: Mix) -> DataFrame:
    """Give each block of the quotas (source, unit) a shard by halving the range of shards again and again."""
    tree = units.withColumn("low", F.lit(0)).withColumn("high", F.lit(mix.shards))
    for depth in range((mix.shards - 1).bit_length()):
        node = Window.partitionBy("low", "high")
        middle = F.ceil((F.col("low") + F.col("high")) / 2).cast("int")
        left = F.round(F.count("*").over(node) * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(mix.seed + depth), "source", "unit"), "source", "unit"))
        tree = tree.withColumn("_left", drawn <= left).withColumn("_middle", middle) \
            .withColumn("low", F.when(F.col("_left"), F.col("low")).otherwise(F.least("_middle", F.col("high") - 1))) \
            .withColumn("high", F.when(F.col("_left"), F.col("_middle")).otherwise(F.col("high"))).drop("_left", "_middle")
    return tree.withColumnRenamed("low", "shard").drop("high")


def last_taken(slim: DataFrame, cut: DataFrame) -> DataFrame:
    """(source, block, last) of the blocks that a quota takes only in part: the last draw that still has room.

    slim: source, block, draw and size of each document. cut: source, block and room, in words. A block is first summed up in
    1,024 slices of its draws, and only the slice in which the room ends is looked at document by document.
    """
    same_block = F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.block") == F.col("c.block"))
    piece = F.shiftright("draw", 54)
    slices = slim.alias("s").join(cut.alias("c"), same_block).groupBy("s.source", "s.block", piece.alias("slice")) \
        .agg(F.sum("size").alias("words"), F.max("draw").alias("top"), F.max("room").alias("room"))
    in_order = Window.partitionBy("source", "block").orderBy("slice")
    ends = slices.withColumn("before", F.sum("words").over(in_order) - F.col("words")).withColumn("full", F.lag("top").over(in_order)) \
        .where((F.col("before") <= F.col("room")) & (F.col("room") < F.col("before") + F.col("words")))
    in_slice = Window.partitionBy("source", "block").orderBy("draw")
    running = slim.alias("s").join(ends.alias("c"), same_block & (piece == F.col("c.slice"))) \
        .select("s.source", "s.block", "draw", "room", "full", (F.col("before") - F.col("size") / 2).alias("middle"), "size") \
        .withColumn("middle", F.col("middle") + F.sum("size").over(in_slice))
    return running.groupBy("source", "block").agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("room"), F.col("draw"))), F.max("full")).alias("last")) \
        .where("last is not null")


def _drawn(seed: int, id_column: str, text_column: str) -> Column:
    """A hash of the id, or of the text where there is no id."""
    return F.xxhash64(F.lit(seed), id_column, F.when(F.col(id_column).isNull(), F.col(text_column).cast("string")))


def place_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", mix: Mix = Mix()) -> DataFrame:
    """The documents with their place in the mix.

    Adds size (words), source_size and target (words of the source, and those the mix wants of
    it), and placements, one shard for each time the document is taken (an empty array if never).
    Other columns stay; columns with these names are replaced. A NULL text has size 0, a NULL
    source is a source. Rows that repeat an id are taken together, rows without an id if their texts are equal. Runs on the same rows agree.
    """
    return _placed(documents, id_column, text_column, source_column, mix)[0]


def _placed(documents: DataFrame, id_column: str, text_column: str, source_column: str, mix: Mix) -> tuple[DataFrame, float]:
    """The documents with their place, and about how many words the mix has."""
    work_root(documents.sparkSession)
    documents = documents.drop("size", "source_size", "target", "placements")
    order = _drawn(mix.seed, id_column, text_column)
    block = F.pmod(_drawn(mix.seed + 1, id_column, text_column), F.lit(mix.blocks)).cast("int")
    slim = documents.select(F.col(source_column).alias("source"), block.alias("block"), order.alias("draw"),
                            word_count(F.col(text_column)).alias("size")).checkpoint()
    blocks = slim.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("words")), mix)

    same_source = F.col("b.source").eqNullSafe(F.col("t.source"))
    passes = F.explode(F.sequence(F.lit(0), F.lit(mix.repeats - 1)))
    dealt = blocks.alias("b").join(targets.alias("t"), same_source).select(
        "b.source", "b.block", F.col("b.words").alias("words"), F.col("t.words").alias("source_size"), "target", passes.alias("pass"))
    sequence = Window.partitionBy("source").orderBy("pass", F.xxhash64(F.lit(mix.seed + 2), "source", "block", "pass"), "block")
    numbered = dealt.withColumn("unit", F.row_number().over(sequence)) \
        .withColumn("room", F.col("target") - F.sum("words").over(sequence) + F.col("words"))
    quota = numbered.where((F.col("room") > 0) & (F.col("words") > 0)).checkpoint()

    last = last_taken(slim, quota.where(F.col("room") < F.col("words")).select("source", "block", "room"))

    shards = split_over_shards(quota.select("source", "unit", "block", (F.col("room") < F.col("words")).alias("partial")), mix)
    limit = F.when(F.col("partial"), F.coalesce("last", F.lit(-LARGEST_HASH - 1))).otherwise(F.lit(LARGEST_HASH))
    places = shards.alias("u").join(last.alias("l"), F.col("u.source").eqNullSafe(F.col("l.source")) & (F.col("u.block") == F.col("l.block")), "left") \
        .groupBy("u.source", "u.block").agg(F.sort_array(F.collect_list(F.struct("unit", "shard", limit.alias("limit")))).alias("places"))
    table = dealt.where(F.col("pass") == 0).alias("d").join(
        places.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.block") == F.col("p.block")), "left") \
        .select(F.col("d.source").alias("_source"), F.col("d.block").alias("_block"), "source_size", "target", F.col("places").alias("_places")).checkpoint()
    if table.count() <= mix.broadcast_blocks:
        table = F.broadcast(table)

    taken = F.filter(F.coalesce("_places", F.array().cast("array<struct<unit:int,shard:int,limit:bigint>>")), lambda p: order <= p["limit"])
    words = (blocks.agg(F.sum("words")).first()[0] or 0) * mix.share
    placed = documents.join(table, F.col(source_column).eqNullSafe(F.col("_source")) & (block == F.col("_block"))).select(
        *documents.columns, word_count(F.col(text_column)).alias("size"), "source_size", "target",
        F.transform(taken, lambda p: p["shard"]).alias("placements"))
    return placed, words


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", mix: Mix = Mix()) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its shard, in random order within a task."""
    placed, words = _placed(documents, id_column, text_column, source_column, mix)
    pieces = int(words / mix.shards / mix.piece_words) + 1
    columns = [c for c in placed.columns if c not in ("size", "source_size", "target", "placements", "shard")]
    rows = placed.select(*columns, F.posexplode("placements").alias("_copy", "shard"))
    drawn = _drawn(mix.seed + 3, id_column, text_column)
    return rows.repartition("shard", F.pmod(F.xxhash64(drawn, "_copy"), F.lit(pieces))) \
        .sortWithinPartitions("shard", F.xxhash64(F.lit(0), drawn, "_copy")).drop("_copy")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the target of its source. Sources weigh
    1, 2, 3 in turn and none is taken more than three times over."""
    return place_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("placements")).cast("long").alias("taken"))
