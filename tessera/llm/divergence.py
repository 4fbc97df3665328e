"""How far the wording of each source differs from the others of its language, and by which terms.

Counts form one matrix per language, with a row per source and a column per term. It is mostly zeros,
so blocks of it are kept as quadtrees: a quadrant of any size that holds only zeros is one node. Two
sources are compared by going down both trees together. Where both quadrants are all zero, all terms in
them differ by the same amount, which is worked out once and multiplied. Only the other leaves are
visited one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.session import workspace
from tessera.tables import read_table

ship_by_value(__name__)

#: Terms need this many documents of their language; a share of 1 is SCALE.
LEAST_DOCUMENTS, SCALE = 3, 1_000_000_000
#: Sources and terms of one block, (source, term) counts held while reading, and quadrants visited at once.
ROWS, COLUMNS, HELD, VISITED = 32, 2048, 500_000, 1_000_000
# ASCII letters and all other alphabets form terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _tallies(counts: dict, docs: dict):
    for (lang, source), found in counts.items():
        n, held = len(found), docs[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), n), pa.repeat(pa.scalar(source, pa.string()), n),
             pa.array(found, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
             pa.array(map(held.__getitem__, found), pa.int64())], ["lang", "source", "term", "count", "docs"])


def _count_terms(batches):
    """Occurrences of each term and documents with it, by language and source, summed over a part of the texts."""
    counts, docs, fresh = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = text.encode("utf-8", "replace").translate(_LETTERS).split()
            before = len(counts[lang, source])
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
            fresh += len(counts[lang, source]) - before
            if fresh > HELD:
                yield from _tallies(counts, docs)
                counts, docs, fresh = defaultdict(Counter), defaultdict(Counter), 0
    yield from _tallies(counts, docs)


def _quadtree(filled: np.ndarray) -> list[np.ndarray]:
    """Levels of a quadtree over a matrix: whether each quadrant of 1, 2, 4 ... rows and columns holds a count."""
    levels = [filled]
    while levels[-1].size > 1:
        rows, columns = levels[-1].shape
        padded = np.pad(levels[-1], ((0, rows % 2), (0, columns % 2)))
        levels.append(padded.reshape(padded.shape[0] // 2, 2, padded.shape[1] // 2, 2).any((1, 3)))
    return levels


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def quadtree_gaps(left: np.ndarray, right: np.ndarray, left_zero: np.ndarray, right_zero: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all terms of the gap from each row of ``right`` to each of ``left``, and back.

    Matrices hold a share per source and term, 0 where nothing was counted; there the share is the
    source's ``*_zero``.
    """
    trees = _quadtree(left > 0), _quadtree(right > 0)
    depth = max(map(len, trees))
    for tree in trees:  # a smaller matrix is one quadrant on all levels above its own root
        tree += [tree[-1]] * (depth - len(tree))
    forth, back = (np.zeros((len(left), len(right)), np.int64) for _ in range(2))
    zeros = np.zeros_like(forth)
    stack = [(depth - 1, *np.zeros((3, 1), np.int64))]
    while stack:
        level, a, b, c = stack.pop()
        if len(a) > VISITED:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half], c[:half]), (level, a[half:], b[half:], c[half:])]
            continue
        some = trees[0][level][a, c] | trees[1][level][b, c]
        width = np.minimum((c[~some] + 1) << level, left.shape[1]) - (c[~some] << level)
        empty = np.zeros((len(left) - 1 >> level) + 1, np.int64)[:, None] + np.zeros((len(right) - 1 >> level) + 1, np.int64)
        np.add.at(empty, (a[~some], b[~some]), width)
        zeros += empty[np.arange(len(left))[:, None] >> level, np.arange(len(right)) >> level]
        a, b, c = a[some], b[some], c[some]
        if not level:
            p, q = left[a, c], right[b, c]
            p, q = np.where(p > 0, p, left_zero[a]), np.where(q > 0, q, right_zero[b])
            np.add.at(forth, (a, b), _gap(p, q))
            np.add.at(back, (a, b), _gap(q, p))
            continue
        parts = [2 * x[:, None] + np.arange(8) // s % 2 for x, s in ((a, 4), (b, 2), (c, 1))]
        a, b, c = (x.ravel() for x in parts)
        inside = (a << level - 1 < len(left)) & (b << level - 1 < len(right)) & (c << level - 1 < left.shape[1])
        if len(a):
            stack.append((level - 1, a[inside], b[inside], c[inside]))
    p, q = left_zero[:, None], right_zero[None]
    return forth + zeros * _gap(p, q), back + zeros * _gap(q, p)


def _compare(table: pa.Table) -> pa.Table:
    """Gaps between all sources of two row blocks over one block of terms."""
    lang, upper, lower = (table.column(c)[0].as_py() for c in ("lang", "upper", "lower"))
    row, share, zero = (table.column(c).to_numpy() for c in ("row", "share", "zero"))
    real = share > 0
    terms = table.column("term").combine_chunks().dictionary_encode()
    column = terms.indices.to_numpy(zero_copy_only=False)[real].astype(np.int64)
    held, column = np.unique(column, return_inverse=True)
    column = np.argsort(np.argsort(-np.bincount(column, minlength=len(held)), kind="stable"))[column]  # common terms first
    sides = []
    for block in (upper, lower):
        mine = row // ROWS == block
        rows, first = np.unique(row[mine], return_index=True)
        matrix = np.zeros((len(rows), len(held)), np.int64)
        cells = mine[real]
        matrix[np.searchsorted(rows, row[real][cells]), column[cells]] = share[real][cells]
        sides.append((rows, matrix, zero[mine][first]))
    (a, left, left_zero), (b, right, right_zero) = sides
    forth, back = quadtree_gaps(left, right, left_zero, right_zero) if len(held) else (np.zeros((len(a), len(b)), np.int64),) * 2
    unseen = _gap(left_zero[:, None], right_zero[None]), _gap(right_zero[None], left_zero[:, None])
    i, j = np.indices(forth.shape).reshape(2, -1)
    i, j = i[a[i] != b[j]], j[a[i] != b[j]]
    found = [(a[i], b[j], forth[i, j], unseen[0][i, j])]
    if upper != lower:
        found.append((b[j], a[i], back[i, j], unseen[1][i, j]))
    row, other, value, zero = map(np.concatenate, zip(*found, strict=True))
    n = len(row)
    return pa.table({"lang": pa.array([lang] * n, pa.string()), "row": row, "other": other, "value": value,
                     "zero_value": zero, "seen": np.full(n, len(held), np.int64)})


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term with add-one counts, in SCALE parts, exact for counts of any size."""
    wide = "decimal(28,0)"
    return F.lit(1) + F.call_function("div", (count + 1).cast(wide) * F.lit(SCALE).cast("decimal(10,0)"), (total + terms).cast(wide))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language in ``docs`` (text, lang, source).

    Part ``pair`` ranks all other sources of the language by how far the source's term shares lie from
    theirs. Part ``term`` ranks the terms that the source uses more than its language does, down to
    ``top_terms``. The gap from share q to share p is (p - q)^2 / q, rounded down. Terms count if at least
    ``least_documents`` documents of the language have them. Null texts, languages and sources are empty
    ones. Ties go to the lesser item. Sources without terms are ranked too, with add-one shares.
    """
    workspace(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    kept = (texts.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
            .repartition("lang", "term")  # serves both sums
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .select("lang", "source", "term", "count", F.sum("count").over(of_term).alias("all"), F.sum("docs").over(of_term).alias("docs"))
            .where(F.col("docs") >= least_documents).drop("docs").checkpoint())
    groups = texts.select("lang", "source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = (kept.groupBy("lang", "term").agg(F.first("all").alias("all"))
             .groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count("*").alias("terms")))
    groups = (groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"])
              .withColumn("row", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long"))
              .withColumn("zero", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
              .withColumn("sources", F.count("*").over(Window.partitionBy("lang"))).checkpoint())

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    usual = _share(F.col("all"), F.col("lang_total"), F.col("terms"))
    terms = (shares.withColumn("usual", usual).where(F.col("share") > F.col("usual"))
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("(share - usual) * (share - usual) div usual").alias("value")))

    blocks = F.greatest(F.ceil(F.col("terms") / COLUMNS), F.lit(1))
    cells = (shares.select("lang", "row", "sources", "term", "share", "zero", F.pmod(F.xxhash64("term"), blocks).alias("block"))
             .union(groups.select("lang", "row", "sources", F.lit(""), F.lit(0), "zero", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))))
    mine, partner = F.floor(F.col("row") / ROWS), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / ROWS)))
    gaps = (cells.withColumn("mine", mine).withColumn("partner", partner)
            .select("lang", "block", F.least("mine", "partner").alias("upper"), F.greatest("mine", "partner").alias("lower"), "row", "term", "share", "zero")
            .groupBy("lang", "block", "upper", "lower")
            .applyInArrow(_compare, "lang string, row long, other long, value long, zero_value long, seen long")
            .groupBy("lang", "row", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("zero_value").alias("zero_value")))
    name = groups.select("lang", "row", "source", "terms")
    pairs = (gaps.join(name, ["lang", "row"])
             .join(name.select("lang", F.col("row").alias("other"), F.col("source").alias("item")), ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("value") + (F.col("terms") - F.col("seen")) * F.col("zero_value")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def run_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source and language, the other sources by distance, and the terms that set the source apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
