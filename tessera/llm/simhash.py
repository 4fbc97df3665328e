"""Near-duplicate documents by SimHash fingerprints.

Every distinct fingerprint is embedded as its bit counts in 32 two-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits, so it can rule pairs out.
The embedding space is cut into a grid over groups of segments: two embeddings within distance d
agree exactly on all but d groups at most, hence share a grid cell. Pairs in a cell are compared
by Manhattan distance first and by their bits after that.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.llm.components import component_roots
from tessera.llm.words import free_name, spaced_words
from tessera.session import workspace
from tessera.tables import read_table

ship_by_value(__name__)

SEED = 42
#: Fingerprints of a grid cell compared in one task at most; larger cells are compared block by block.
BLOCK = 2048


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    Texts shorter than a shingle count as one; a text without words has fingerprint zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):  # long texts in steps of bounded memory
        part = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                for i in range(start, min(n, start + 65_536))]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Fingerprint of each whole text as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))
    return hashed.asNondeterministic()(text)


def segment_counts(fp: Column) -> Column:
    """Bit count of each two-bit segment, written in unary (0, 1 or 3).

    In this form, differing bits of two embeddings number exactly their Manhattan distance.
    """
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(low)
    one, two = fp.bitwiseAND(low).bitwiseOR(high), fp.bitwiseAND(low).bitwiseAND(high)
    return one.bitwiseOR(F.shiftleft(two, 1))


def grid_cells(counts: Column, distance: int, shared: int = 2) -> Column:
    """Keys of the grid cells that hold an embedding: one for every choice of ``shared`` groups.

    The 32 segments form distance + shared groups, so that embeddings within ``distance`` agree on
    at least ``shared`` of them.
    """
    groups = distance + shared
    edges = [round(32 * g / groups) * 2 for g in range(groups + 1)]
    masks = [((1 << edges[g + 1]) - 1) ^ ((1 << edges[g]) - 1) for g in range(groups)]
    keys = []
    for k, chosen in enumerate(combinations(masks, shared)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*keys)


def _unary(x: np.ndarray) -> np.ndarray:
    low = np.uint64(0x5555555555555555)
    a, b = x & low, (x >> np.uint64(1)) & low
    return (a | b) | ((a & b) << np.uint64(1))


def _spanning_links(x: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each fingerprint to the least one it reaches within ``x``."""
    counts, left, right = _unary(x), [], []
    for start in range(0, len(x), 512):
        near = np.bitwise_count(counts[start:start + 512, None] ^ counts[None]) <= distance
        i, j = np.nonzero(near)
        i += start
        true = (i < j) & (np.bitwise_count(x[i] ^ x[j]) <= distance)
        left.append(i[true])
        right.append(j[true])
    i, j = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(x))
    while len(i):
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.nonzero(label != np.arange(len(x)))[0]
    return x[moved], x[label[moved]]


def fingerprint_links(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Links (u, v) that connect all fingerprints in ``fps`` (fp, distinct) within ``distance`` bits.

    A cell of at most ``BLOCK`` fingerprints is one group. A larger one is dealt into blocks, and
    every pair of blocks is a group, so no task ever holds more than two blocks and no pair is lost.
    Only links that span the connected fingerprints of a group are kept, not all its pairs.
    """
    cells = fps.select("fp", F.explode(grid_cells(segment_counts(F.col("fp")), distance)).alias("cell"))
    large = (cells.groupBy("cell").count().where(F.col("count") > BLOCK)
             .select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fp", F.lit("block")), F.col("blocks")).cast("int")
    dealt = (cells.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("fp", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("pair")))
    groups = dealt.groupBy("pair").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def link(batches):
        for batch in batches:
            found = [_spanning_links(np.unique(np.array(x, np.int64)).view(np.uint64), distance)
                     for x in batch.column("fps").to_numpy(zero_copy_only=False)]
            u, v = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.uint64)]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return groups.mapInArrow(link, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Fingerprints that differ in at most ``distance`` bits link their documents; component_id is the
    smallest doc_id reachable over links. Null, empty and blank texts share fingerprint zero. A row
    with a null doc_id gets the component of its fingerprint, null if no other row has an id there.
    """
    workspace(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).checkpoint()
    roots = component_roots(fingerprint_links(firsts.select("fp"), distance)).checkpoint()
    linked = roots.join(firsts, F.col("node") == F.col("fp")).select("fp", "root", "first")
    least = linked.groupBy(F.col("root").alias("r")).agg(F.min("first").alias("least"))
    shared = (firsts.where("rows > 1").select("fp", "first")
              .union(linked.join(least, F.col("root") == F.col("r")).select("fp", F.col("least").alias("first")))
              .groupBy(F.col("fp").alias("k")).agg(F.min("first").alias("first")))
    return (marked.join(shared, F.col("fp") == F.col("k"), "left")
            .select("doc_id", "fp", F.coalesce("first", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest doc_id.

    Rows that repeat a kept doc_id are dropped too. Rows without a doc_id can't be told apart, so
    they are all kept. Columns stay as they are.
    """
    found = near_duplicates(docs, shingle, distance).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")).checkpoint()
    gone, again = free_name(docs, "gone"), free_name(docs, "again")
    kept = docs.join(found.where("doc_id != component_id").select(F.col("doc_id").alias(gone)),
                     F.col("doc_id") == F.col(gone), "left_anti")
    repeated = found.where("rows > 1").select(F.col("doc_id").alias(again))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, F.col("doc_id") == F.col(again), "left_anti").union(
        kept.join(repeated, F.col("doc_id") == F.col(again), "left_semi").dropDuplicates(["doc_id"]))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
