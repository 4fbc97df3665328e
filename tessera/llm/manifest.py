"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of each source form a tree, and the sources' roots form one more tree above them. Only every
few levels are stored. The levels between are recomputed from the stored nodes below them, one aligned
subtree at a time: once to find the subtree's top, and again to read off the siblings of its nodes.
A subtree has a bounded number of nodes, so a source with most of the rows is as spread out as any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import ordinal
from tessera.sources.landing import land_copy
from tessera.tables import read_table

#: Nodes under one parent, and levels from one stored level to the next.
FAN_OUT, STORED_EVERY = 3, 5
#: Leaves joined to their tree under one key.
PART = 5000


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts' UTF-8 bytes in a row."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row; each value carries its length, so no two different rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _height(size: Column, fan_out: int, most: int) -> Column:
    """Levels from ``size`` nodes up to their root, at most ``most``."""
    return sum((F.when(size > fan_out ** k, 1).otherwise(0) for k in range(most)), F.lit(0))


def _parents(nodes: Column, fan_out: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fan_out).cast("int"))
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * fan_out + 1, fan_out), "")))


def _subtrees(level: DataFrame, fan_out: int, every: int) -> DataFrame:
    """One row per aligned subtree: its stored nodes in ``l0`` and the levels above them in ``l1``, ``l2``, ...

    Levels above the root of the whole tree are null.
    """
    found = (level.groupBy("tree", F.floor(F.col("place") / fan_out ** every).alias("above"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("nodes"), F.max("size").alias("size"))
             .withColumn("height", _height(F.col("size"), fan_out, every)).withColumn("l0", F.col("nodes.node")))
    for k in range(every):
        found = found.withColumn(f"l{k + 1}", F.when(F.col("height") > k, _parents(F.col(f"l{k}"), fan_out)))
    return found


def _stored_levels(leaves: DataFrame, fan_out: int, every: int) -> list[DataFrame]:
    """The stored levels of all trees, from ``leaves`` (tree, place, node, item, size) to one root per tree."""
    levels, longest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while longest > 1:
        tops = F.coalesce(*[F.col(f"l{k}") for k in range(every, -1, -1)])
        above = _subtrees(levels[-1], fan_out, every).select(
            "tree", F.col("above").alias("place"), tops[0].alias("node"), F.lit(None).cast("int").alias("item"),
            F.ceil(F.col("size") / fan_out ** every).alias("size"))
        levels.append(land_copy(above, "manifest-level"))
        longest = -(-longest // fan_out ** every)
    return levels


def _proofs(levels: list[DataFrame], upper: DataFrame, fan_out: int, every: int) -> DataFrame:
    """(item, node, proof, and what ``upper`` has) of every leaf; ``upper`` has a row per tree with the proof of its root."""
    rest = [c for c in upper.columns if c not in ("tree", "proof")]
    known = upper.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        trees = _subtrees(level, fan_out, every).join(
            known.select(F.col("tree").alias("of"), F.col("place").alias("at"), "proof", *rest),
            (F.col("tree") == F.col("of")) & (F.col("above") == F.col("at")))

        def siblings(j: Column) -> Column:
            steps = []
            for k in range(every):
                nodes, here = F.col(f"l{k}"), F.floor(j / fan_out ** k).cast("int")
                before = here % fan_out
                steps.append(F.struct(
                    F.array_join(F.slice(nodes, here - before + 1, before), "").alias("before"),
                    F.array_join(F.slice(nodes, here + 2, fan_out - 1 - before), "").alias("after")))
            return F.slice(F.array(*steps), 1, F.col("height"))

        each = F.transform("nodes", lambda node, j: F.struct(
            node["place"].alias("place"), node["node"].alias("node"), node["item"].alias("item"),
            F.concat(siblings(j), F.col("proof")).alias("proof")))
        known = trees.select("tree", F.explode(each).alias("leaf"), *rest).select("tree", "leaf.*", *rest)
    if len(levels) == 1:  # every tree is a single leaf
        known = levels[0].join(upper.withColumnRenamed("tree", "of"), F.col("tree") == F.col("of"))
    return known.select("tree", "item", "node", "proof", *rest)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives together with its siblings."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def merkle_proofs(docs: DataFrame, leaf: Column, carry: Sequence[Column] = (), fan_out: int = FAN_OUT,
                  every: int = STORED_EVERY) -> DataFrame:
    """(doc_id, carried columns, leaf, subroot, root, proof) of every row of ``docs`` (doc_id, source and others).

    ``leaf`` is the row's digest. A source's leaves ascend by doc_id, nulls first and ties by digest.
    ``fan_out`` neighbours have one parent, the last ones of a level may be fewer, and a lone node is its
    tree's root. ``subroot`` is the source's root. The subroots, null source first, lead to ``root`` in the
    same way. ``proof`` lists, from the leaf up, the digests before and after the node on its way to ``root``.
    An empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # sorts like the source, null first
    leaves = docs.select(tree.alias("tree"), leaf.alias("node"), F.struct("doc_id", *carry).alias("item"))
    ranked = ordinal(leaves, ["tree", F.col("item.doc_id").asc_nulls_first(), "node"], "rank", "long")
    # A tree meets its leaves in parts of PART ranks, so that a large one isn't one join key.
    part = F.floor(F.col("rank") / PART)
    trees = (ranked.groupBy(F.col("tree").alias("of")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
             .withColumn("at", F.explode(F.sequence(F.floor(F.col("first") / PART), F.floor((F.col("first") + F.col("size") - 1) / PART)))))
    leaves = ranked.join(trees, (F.col("tree") == F.col("of")) & (part == F.col("at"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "node", "item", "size")
    levels = _stored_levels(leaves, fan_out, every)

    subroots = ordinal(levels[-1].select(F.col("tree").alias("item"), "node"), ["item"], "rank", "long")
    total = subroots.count()
    top = _stored_levels(subroots.select(F.lit("").alias("tree"), (F.col("rank") - 1).alias("place"), "node", "item",
                                         F.lit(total).cast("long").alias("size")), fan_out, every)
    start = top[-1].select("tree", F.col("node").alias("root"), F.expr("cast(array() as array<struct<before string, after string>>)").alias("proof"))
    upper = _proofs(top, start, fan_out, every).select(F.col("item").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return _proofs(levels, upper, fan_out, every).select("item.*", F.col("node").alias("leaf"), "subroot", "root", "proof")


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and proof, and whether it still leads to the root.

    To show that changes are found, half of the documents (an even CRC-32 of the doc_id) are checked
    after losing their line ends.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    checked = F.when(changed, row_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).alias("checked")
    proofs = merkle_proofs(docs, row_digest(*fields, F.col("text")), [checked])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
                          fold(F.coalesce("checked", "leaf"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
