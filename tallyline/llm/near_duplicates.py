"""Near-duplicate documents by MinHash, sequential Bayesian pruning and exact verification.

1. Every text becomes a set of hashed word shingles with a MinHash sketch. Texts with equal sets
   form one class and go on as one row.
2. Sketches are cut into bands; classes that share a band are candidates. Their sketches are
   compared a batch of hashes at a time, and a pair is dropped as soon as the posterior chance
   that it is similar enough falls under the chosen miss probability.
3. What survives only says which classes may belong together. Within each such group the full
   sets are intersected, and only pairs that really reach the similarity become links.

No step emits the pairs of a group: tasks compare them in memory and return one row per member.
Buckets over a size are linked as a whole in step 2, without a comparison, which costs time in
step 3 but no link. Groups that are too large for one task are compared in blocks that share a few members,
and only what these leave apart is compared with all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.shingles import SHINGLE_WORDS, MinHasher, set_batches, sketch_batches
from tallyline.operators.identity import component_stars
from tallyline.session import work_root
from tallyline.sources.tables import read_table


@dataclass(frozen=True)
class Similarity:
    """percent: smallest Jaccard similarity of a link, in hundredths. miss: accepted chance, for
    each batch of hashes, that pruning drops a pair of just that similarity. bucket_rows: buckets
    over this size are linked whole. block_shingles, block_sets: about how many shingles and sets one task compares at
    once; larger groups are cut into blocks. common_sets: about how many members all blocks of a group get. flag_bits: 2^flag_bits bits tell every task which texts may be in a group. With 16 bands of 5 rows a pair of similarity 0.85 shares no band once in 12,000 times,
    one of 0.8 once in 600."""

    percent: int = 80
    width: int = SHINGLE_WORDS
    bands: int = 16
    rows: int = 5
    batch: int = 16
    miss: float = 1e-5
    bucket_rows: int = 256
    block_shingles: int = 1 << 19
    block_sets: int = 1024
    common_sets: int = 16
    flag_bits: int = 26


def least_matches(n: int, percent: int, miss: float, chance: float = 1 / 256) -> int:
    """The fewest agreements in n hashes that keep a pair.

    With a uniform prior the similarity given m agreements in n has a Beta(m + 1, n - m + 1)
    posterior; the pair is dropped when the posterior mass at or above the threshold is under
    miss. For whole parameters that mass is a binomial sum. One-byte hashes also agree by chance.
    """
    t = percent / 100 * (1 - chance) + chance
    mass = 0.0
    for m in range(n + 1):
        mass += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if mass >= miss:
            return m
    return n


def lowest_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that it reaches over the links left-right."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _pairs(sizes: np.ndarray, limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within each of some consecutive buckets, about limit at a time."""
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.arange(len(starts))
    before = rows - starts  # a row pairs with each earlier row of its bucket
    ends = np.cumsum(before)
    low = 0
    while low < len(rows):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + limit, side="right")))
        n = before[low:high]
        right = np.repeat(rows[low:high], n)
        left = np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n) + starts[right]
        yield left, right
        low = high


def plausible_links(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Buckets (ids, sketches) to (u, v) rows that tie each member to the lowest one that it may be like."""
    n_hashes = similarity.bands * similarity.rows
    stops = [min(n_hashes, k) for k in range(similarity.batch, n_hashes + similarity.batch, similarity.batch)]
    least = {n: least_matches(n, similarity.percent, similarity.miss) for n in stops}
    for batch in batches:
        ids, sketches = batch.column(0), batch.column(1)
        sizes = np.diff(ids.offsets.to_numpy())
        nodes = ids.flatten().to_numpy()
        seen = np.frombuffer(b"".join(sketches.flatten().to_pylist()), dtype=np.uint8).reshape(-1, n_hashes)
        kept = []
        for left, right in _pairs(sizes):
            agreed = np.zeros(len(left), dtype=np.int32)
            begin = 0
            for n in stops:
                agreed += (seen[left, begin:n] == seen[right, begin:n]).sum(axis=1, dtype=np.int32)
                stay = agreed >= least[n]
                left, right, agreed, begin = left[stay], right[stay], agreed[stay], n
            kept.append((left, right))
        left, right = (np.concatenate([k[i] for k in kept] or [np.zeros(0, dtype=int)]) for i in (0, 1))
        label = lowest_labels(len(nodes), left, right)
        moved = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], names=["u", "v"])


def _common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two sets share, as products of 0/1 matrices over the shared values."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[value]
    value, of = number[value[keep]], of[keep]
    order = np.argsort(value, kind="stable")
    value, of = value[order], of[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(value, [low, low + columns])
        holds = np.zeros((len(sets), min(columns, int(shared.sum()) - low)), dtype=np.float32)
        holds[of[a:b], value[a:b] - low] = 1
        total += holds @ holds.T
    return total


def exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Groups (ids, packed sets) to (u, v) rows that tie each member to the lowest one that it reaches
    over pairs whose sets are similar enough."""
    for batch in batches:
        out: list[tuple[int, int]] = []
        for ids, packed in zip(batch.column(0), batch.column(1), strict=True):
            ids = ids.values.to_numpy()
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in packed.values]
            size = np.array([len(s) for s in sets], dtype=np.int64)
            common = _common(sets).astype(np.int64)
            near = 100 * common >= percent * (size[:, None] + size - common)
            left, right = np.nonzero(np.triu(near, 1))
            label = lowest_labels(len(ids), left, right)
            out += [(int(ids[i]), int(ids[k])) for i, k in enumerate(label.tolist()) if i != k]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], type=pa.int64()) for i in (0, 1)], names=["u", "v"])


def _bitmap(ids: DataFrame, slot: Column, bits: int) -> np.ndarray:
    """2^bits flags, one set for the slot of each id. Their size doesn't depend on the number of ids: the more
    there are, the more other ids share a flag. So they are fetched by one job, whatever the number of partitions."""
    flags = ids.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("flags"))
    out = np.zeros((max(1, (1 << bits) >> 15), 4096), dtype=np.uint8)
    for row in flags.collect():
        out[row["part"] - 1] = np.frombuffer(row["flags"], dtype=np.uint8)
    return out.ravel()


def flagged_sets(batches: Iterator[pa.RecordBatch], flags, width: int) -> Iterator[pa.RecordBatch]:
    """(text, id, slot) to (id, set) of the rows whose slot is flagged."""
    def wanted() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((flags.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))
    return set_batches(wanted(), width)


def _links(texts: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """(u, v) rows that tie similar members of a group; members have id, root and meets, the numbers of the comparisons they take part in.
    Only texts that may be among them are cut into sets and shuffled."""
    slot = F.shiftrightunsigned(F.xxhash64("id"), 64 - similarity.flag_bits)
    flags = texts.sparkSession.sparkContext.broadcast(_bitmap(members.select("id"), slot, similarity.flag_bits))
    width, percent = similarity.width, similarity.percent
    sets = texts.select("text", "id", slot.alias("slot")).mapInArrow(lambda batches: flagged_sets(batches, flags, width), "id long, shingles binary")
    return sets.join(members, "id").select("root", "id", "shingles", F.explode("meets").alias("meeting")).groupBy("root", "meeting") \
        .agg(F.collect_list(F.struct("id", "shingles")).alias("m")).select("m.id", "m.shingles") \
        .mapInArrow(lambda batches: exact_links(batches, percent), "u long, v long")


def _components(edges: DataFrame) -> DataFrame:
    """(id, root) of every node of some edges, which are worked out once."""
    stars = component_stars(edges)
    return stars.select(F.col("v").alias("id"), F.col("u").alias("root")).union(stars.select("u", "u").distinct())


def _joined_blocks(texts: DataFrame, blocked: DataFrame, linked: DataFrame, similarity: Similarity) -> DataFrame:
    """The components of groups that were compared in blocks. The members that all blocks had in common join most of a group; what
    its largest part lacks is now compared with all blocks."""
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    large = blocked.where("blocks > 1").join(linked.withColumnRenamed("root", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    parts = large.groupBy("root", "part").agg(F.count("*").alias("part_size"))
    largest = parts.groupBy("root").agg(F.max_by("part", F.struct("part_size", "part")).alias("largest"), F.sum("part_size").alias("whole"),
                                        F.max("part_size").alias("most")).where("most < whole")
    rest = large.join(largest, "root").withColumn("apart", F.col("part") != F.col("largest")).checkpoint()
    if rest.limit(1).count():
        rest_blocks = F.ceil(F.col("blocks") * (F.col("whole") - F.col("most")) / F.col("whole")).cast("int")
        own = F.pmod(F.xxhash64("id", F.lit(2)), rest_blocks).cast("int")
        meets = F.transform(F.sequence(F.lit(0), rest_blocks - 1), lambda other: other * F.col("blocks") + F.col("block"))
        row = F.transform(every, lambda other: own * F.col("blocks") + other)
        links = _links(texts, rest.withColumn("meets", F.when(F.col("apart"), F.array_union(row, meets)).otherwise(meets)), similarity)
        linked = _components(linked.where("id != root").select(F.col("id").alias("u"), F.col("root").alias("v")).union(links))
    return linked


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          similarity: Similarity = Similarity()) -> DataFrame:
    """(id, n_shingles, component_id) for each document, component_id being the smallest id that it
    reaches over links.

    A missing or blank text has no shingles and stays alone. A row without an id stays alone too,
    with a NULL component. Rows that repeat an id count as one document with all their links. Other
    columns are ignored. An empty table gives an empty result.
    """
    work_root(documents.sparkSession)
    hasher = MinHasher(similarity.bands, similarity.rows)
    width = similarity.width
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = texts.mapInArrow(
        lambda batches: sketch_batches(batches, hasher, width),
        "id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>").checkpoint()
    equal = ["n_shingles", "set_a", "set_b"]
    classes = sketched.where("n_shingles > 0 and id is not null").groupBy(*equal).agg(
        F.min("id").alias("first_id"), F.any_value("sketch").alias("sketch"), F.any_value("bands").alias("bands")).checkpoint()

    banded = classes.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("lowest")).where("n > 1")
    members = banded.join(buckets, "bucket")
    compared = members.where(F.col("n") <= similarity.bucket_rows) \
        .join(classes.select(F.col("first_id").alias("id"), "sketch"), "id") \
        .groupBy("bucket").agg(F.collect_list(F.struct("id", "sketch")).alias("m")).select("m.id", "m.sketch") \
        .mapInArrow(lambda batches: plausible_links(batches, similarity), "u long, v long")
    whole = members.where((F.col("n") > similarity.bucket_rows) & (F.col("id") > F.col("lowest"))) \
        .select(F.col("id").alias("u"), F.col("lowest").alias("v"))
    grouped = _components(compared.union(whole))

    members = grouped.join(classes.select(F.col("first_id").alias("id"), "n_shingles"), "id")
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("values"))
    n_blocks = F.ceil(F.greatest(F.col("n") / similarity.block_sets, F.col("values") / similarity.block_shingles)).cast("int")
    blocked = grouped.join(sizes.select("root", n_blocks.alias("blocks"), "n"), "root") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).checkpoint()
    # Each block is compared in itself and with a few members that all blocks of the group get.
    common = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("n") / similarity.common_sets)) == 0
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    links = _links(texts, blocked.withColumn("meets", F.when(common, every).otherwise(F.array("block"))), similarity)
    linked = _components(links)

    if blocked.where("blocks > 1").limit(1).count():
        linked = _joined_blocks(texts, blocked, linked, similarity)

    named = classes.select(*equal, "first_id").join(linked.withColumnRenamed("id", "first_id"), "first_id", "left") \
        .select(*equal, F.coalesce("root", "first_id").alias("reached"))
    return sketched.select("id", *equal).join(named, equal, "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("reached", "id")).alias("component_id"))


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       similarity: Similarity = Similarity()) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; all columns stay.

    Rows are judged by their texts, so repeated and NULL ids do no harm: no text is lost because another has its id, and of
    equal rows one stays. Missing and blank texts all stay.
    """
    text_hash = F.xxhash64(F.col(text_column).cast("string"))
    hashed = documents.select(text_hash.alias("_text"), F.col(text_column).alias("_words"), F.col(id_column).alias("_id"))
    groups = near_duplicate_groups(hashed, "_text", "_words", similarity).where("n_shingles > 0").select("_text", "component_id").distinct()
    texts = hashed.groupBy("_text", "_id").agg(F.count("*").alias("_rows")).groupBy("_text").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_rows")).alias("_kept"), F.sum("_rows").alias("_rows")).join(groups, "_text")
    first = texts.groupBy("component_id").agg(F.min(F.struct("_kept", "_text")).alias("_first"), F.sum("_rows").alias("_all")).where("_all > 1")
    verdicts = texts.join(first, "component_id").select(
        "_text", F.col("_kept._id").alias("_kept_id"), (F.col("_text") == F.col("_first._text")).alias("_stays"), (F.col("_kept._rows") > 1).alias("_repeated")).checkpoint()
    judged = documents.withColumn("_text", text_hash).join(verdicts, "_text", "left") \
        .where(F.col("_stays").isNull() | (F.col("_stays") & F.col(id_column).eqNullSafe(F.col("_kept_id"))))
    if not verdicts.where("_stays and _repeated").limit(1).count():
        return judged.select(documents.columns)
    again = F.coalesce("_repeated", F.lit(False))
    return judged.where(~again).union(judged.where(again).dropDuplicates(["_text"])).select(documents.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document at a similarity of 0.85: the smallest doc_id of its
    group, and whether the document is the one that its group keeps."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), similarity=Similarity(percent=85))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
