"""Removal of byte strings that an earlier document holds too, by prefix doubling.

Every byte position is a suffix, and a name stands for the rank of its first bytes. Names of doubled
strings are made of the pair of names at a growing offset (1, 2, 4 and so on). Spark sorts them with
their documents. Positions whose names are unique drop out before the next length, and the others
are named again until they are unique or as long as ``length``:

1. Strings of about half the length, at a few sampled positions only. The sample depends on the text alone, and
   every string of ``length`` bytes holds a sampled position, so none that repeats is missed.
2. All strings around one sampled position, as one run. Whole runs that an earlier document holds
   are settled here, which is nearly all repeated text.
3. Single strings of ``length`` bytes, where runs agree in part: at the ends of shared passages.

Names travel in compressed blocks, a few for each part of the texts, and are sorted bucket by bucket. No
name depends on where a document lies. No task holds more than one bucket, one text or ``STEP`` bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera._shipping import ship_by_value
from tessera.llm.words import free_name
from tessera.tables import read_table

ship_by_value(__name__)

#: Bytes of text named at once, names sorted before they are sent, and bytes of text for each bucket of names.
STEP, HELD, BUCKET_BYTES = 120_000, 1_000_000, 5_000_000
#: Bytes whose least hash in a string decides its sampled position.
SEED = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(29))) * _MIX + b
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _doubled(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` of every ``length`` neighbouring values, from pairs at offsets that double."""
    size = 1
    while 2 * size <= length:
        values = join(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return join(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, ends: np.ndarray, length: int):
    """Runs of neighbouring strings that share their sampled position.

    ``ends`` are the ends of the texts in ``data``. Yields, for each piece, the names of the sampled
    half-length strings, the names of the runs, each run's first string and its number of strings,
    and the names of all strings with the place where they begin.
    """
    apart = max(1, (length + 1 - SEED) // 2)  # sampled positions are at most so far apart
    seed = length + 1 - 2 * apart
    for at in range(0, len(data), STEP):
        piece = data[at:at + STEP + length - 1]
        if len(piece) < length:
            continue
        letters = (piece.astype(np.uint64) + np.uint64(1)) * _MIX
        half, whole = _doubled(letters, length + 1 - apart, _pair), _doubled(letters, length, _pair)
        seeds = _doubled(letters, seed, _pair)
        least = _doubled((seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64), length - seed + 1, np.minimum)
        begin = np.arange(at, at + len(whole))
        begin = begin[begin + length <= ends[np.searchsorted(ends, begin, "right")]]
        if not len(begin):
            continue
        sampled = (least[begin - at] & _PLACE).astype(np.int64)
        sampled -= np.where(sampled - (begin - at) >= apart, apart, 0)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(sampled) != 0) | (np.diff(begin) != 1)]))
        first, size = begin[new], np.diff(np.append(new, len(begin)))
        name = _pair(_pair(whole[first - at], whole[first + size - 1 - at]), size.astype(np.uint64))
        yield half[sampled[new]], name, first, size, whole, at


def _packed(text: Column) -> Column:
    """Compressed texts, which take half the room of plain ones in a shuffle. Nulls stay null."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor().compress
        return texts.map(lambda t: None if t is None else pack(t.encode("utf-8", "replace")))
    return packed(text)


def _groups(texts: pa.Array):
    """(rows, bytes, ends) of whole texts that have ``STEP`` bytes together, or of one longer text.

    ``texts`` are plain or packed.
    """
    rows, held, size = [], [], 0
    unpack = zstandard.ZstdDecompressor().decompress
    for row, text in enumerate(texts):
        data = text.as_py() or b""
        data = data.encode("utf-8", "replace") if isinstance(data, str) else data and unpack(data)
        if held and size + len(data) > STEP:
            yield rows, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(d) for d in held])
            rows, held, size = [], [], 0
        rows.append(row)
        held.append(data)
        size += len(data)
    if held:
        yield rows, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(d) for d in held])


def _settled(anchor: np.ndarray, name: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (anchor, name, doc) as places in sorted order, whether a smaller doc has the same name, and
    whether other documents have other names with the same anchor."""
    order = np.lexsort((doc, name, anchor))
    anchor, name, doc = anchor[order], name[order], doc[order]
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(order)]
    new_name = new_anchor | np.concatenate([[True], name[1:] != name[:-1]])[:len(order)]
    fresh = new_name | np.concatenate([[True], doc[1:] != doc[:-1]])[:len(order)]
    heads, groups = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
    least = doc[np.flatnonzero(new_name)][np.cumsum(new_name) - 1]
    if len(order):
        several = np.add.reduceat(new_name.astype(np.int64), heads) > 1
        shared = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
        parts = (several & shared)[groups]
    else:
        parts = np.zeros(0, bool)
    return order[fresh], (doc > least)[fresh], parts[fresh]


SENT = "bucket int, size int, width int, block binary"


def _send(columns: list[np.ndarray], buckets: int, frequent: np.ndarray):
    """One compressed block for each bucket, from (doc, names ...) of a part of the texts.

    If a smaller document of the part has the same name, the name is known to repeat and needs no
    comparison. So a passage in very many texts sends one name for each part of them. The names around
    a very frequent anchor are spread by their own hash.
    """
    doc, *names = columns
    anchor, name = names[0], names[-1]
    kept, known, _ = _settled(anchor, name, doc)
    columns = [c[kept] for c in columns]
    doc, anchor, name = columns[0], columns[1], columns[-1]
    key = np.where(known, doc.view(np.uint64) * _MIX, np.where(np.isin(anchor, frequent), name, anchor))
    bucket = (_pair(key, key) >> np.uint64(8)) % np.uint64(buckets)
    order = np.lexsort((known, bucket))  # names of one bucket stay sorted, so their bytes compress well
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)):
        part = order[edges[b]:edges[b + 1]]
        planes = [np.ascontiguousarray(c[part].view(np.uint8).reshape(len(part), -1).T).reshape(-1) for c in (*columns, known)]
        yield int(b), len(part), len(columns), pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def _sender(parts, buckets: int, frequent: np.ndarray):
    """Gathers (doc, names ...) arrays until ``HELD`` names, and sends them."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        rows = list(_send([np.concatenate(c) for c in zip(*held, strict=True)], buckets, frequent))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                                          ["bucket", "size", "width", "block"])

    for part in parts:
        if len(part[0]):
            held.append(part)
            size += len(part[0])
        if size >= HELD:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _receive(table: pa.Table) -> list[np.ndarray]:
    """doc, names and whether they are known to repeat, of all blocks of a bucket."""
    found = []
    for size, width, block in zip(*(table.column(c) for c in ("size", "width", "block")), strict=True):
        size, width = size.as_py(), width.as_py()
        data = np.frombuffer(pa.decompress(block.as_buffer(), size * (8 * width + 1), "zstd"), np.uint8)
        words = data[:8 * width * size].reshape(width, 8, size)
        found.append([*(np.ascontiguousarray(w.T).view(np.uint64).reshape(-1) for w in words), data[8 * width * size:].astype(bool)])
    doc, *names, known = (np.concatenate(c) for c in zip(*found, strict=True))
    return [doc.view(np.int64), *names, known]


def _compare(frequent: np.ndarray):
    """Sorts the names of one bucket; unique ones drop out."""
    def compare(table: pa.Table) -> pa.Table:
        doc, *names, known = _receive(table)
        anchor, name, other = names[0][~known], names[-1][~known], doc[~known]
        kept, repeats, parts = _settled(anchor, name, other)
        if len(names) > 1:
            parts |= np.isin(anchor[kept], frequent)
        left = repeats | parts
        return pa.table({"doc": np.concatenate([doc[known], other[kept][left]]),
                         "name": np.concatenate([names[-1][known], name[kept][left]]).view(np.int64),
                         "repeats": np.concatenate([np.ones(known.sum(), bool), repeats[left]])})
    return compare


def _name_runs(length: int, buckets: int, frequent: np.ndarray):
    """Runs of all documents that have an id."""
    def parts(batches):
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for rows, data, ends in _groups(batch.column("text")):
                for anchor, run, first, *_ in _runs(data, ends, length):
                    yield docs[rows][np.searchsorted(ends, first, "right")], anchor, run
    return lambda batches: _sender(parts(batches), buckets, frequent)


def _usual(length: int):
    """How many different runs some texts have around each anchor."""
    def usual(batches):
        for batch in batches:
            for _, data, ends in _groups(batch.column("text")):
                for anchor, run, *_ in _runs(data, ends, length):
                    pairs = np.unique(np.stack([anchor, run], 1), axis=0)
                    anchors, n = np.unique(pairs[:, 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])
    return usual


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.sort(np.array(x if x is not None else [], np.int64).view(np.uint64)) for x in column.to_numpy(zero_copy_only=False)]


def _within(names: np.ndarray, owner: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """Whether each name is in its owner's list; ``owner`` ascends."""
    found = np.zeros(len(names), bool)
    edges = np.searchsorted(owner, np.arange(len(lists) + 1))
    for k, wanted in enumerate(lists):
        part = slice(edges[k], edges[k + 1])
        if len(wanted) and edges[k + 1] > edges[k]:
            at = np.minimum(np.searchsorted(wanted, names[part]), len(wanted) - 1)
            found[part] = wanted[at] == names[part]
    return found


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``first`` and have ``size`` places."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _name_strings(length: int, buckets: int):
    """Single strings of the runs that are still open."""
    def parts(batches):
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("open")), 0))
            docs, still = batch.column("doc").to_numpy(), _lists(batch.column("open"))
            for rows, data, ends in _groups(batch.column("text")):
                for _, run, first, size, whole, at in _runs(data, ends, length):
                    owner = np.searchsorted(ends, first, "right")
                    left = _within(run, owner, [still[r] for r in rows])
                    yield docs[rows][np.repeat(owner[left], size[left])], whole[_spread(first[left], size[left]) - at]
    return lambda batches: _sender(parts(batches), buckets, np.zeros(0, np.uint64))


def _cut(length: int, text: int):
    """Adds to each row the spans of its repeated bytes and the bytes that are left; unpacks column ``text``."""
    def cut(batches):
        for batch in batches:
            runs, strings = _lists(batch.column(batch.num_columns - 2)), _lists(batch.column(batch.num_columns - 1))
            spans, kept, whole_texts = [], [], []
            for rows, data, ends in _groups(batch.column(text)):
                edge = np.zeros(len(data) + 1, np.int32)
                for _, run, first, size, whole, at in _runs(data, ends, length):
                    owner = np.searchsorted(ends, first, "right")
                    gone = _within(run, owner, [runs[r] for r in rows])
                    np.add.at(edge, first[gone], 1)
                    np.add.at(edge, first[gone] + size[gone] + length - 1, -1)
                    some = np.array([len(strings[r]) > 0 for r in rows])[owner]
                    begin = _spread(first[some], size[some])
                    begin = begin[_within(whole[begin - at], np.repeat(owner[some], size[some]), [strings[r] for r in rows])]
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + length, -1)
                covered = np.cumsum(edge[:-1]) > 0
                for start, end in zip([0, *ends[:-1]], ends, strict=True):
                    part = covered[start:end]
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype(np.int8)))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
                    kept.append(data[start:end][~part].tobytes())
                    whole_texts.append(data[start:end].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = batch.columns[:-3]
            columns[text] = pa.array(whole_texts, pa.binary(), mask=columns[text].is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             [*batch.schema.names[:-3], "spans", "kept"])
    return cut


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and others) with the bytes that repeat an earlier document.

    A byte repeats if a string of ``length`` bytes around it also starts in a document with a smaller
    doc_id. Strings are judged on the given texts and never cross documents. Added columns are
    ``spans``, the runs of repeated bytes as (start, end) offsets, and ``kept``, the other bytes in
    order. Columns of these names are replaced. Null texts count as empty. Rows with one doc_id don't
    repeat each other, and a row without doc_id stays whole and removes nothing elsewhere.
    """
    if length < 2:
        raise ValueError("length must be 2 or more")
    docs = docs.drop("spans", "kept")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = 1 + size // BUCKET_BYTES
    # Which anchors have very many different runs is read off some texts. It only decides where names
    # are compared, never which.
    often = (texts.sample(min(1.0, (2000 + 20 * buckets) / max(rows, 1)), seed=7)
             .mapInArrow(_usual(length), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")))
    often = often.where(F.col("n") >= 50).orderBy(F.desc("n")).limit(4 * buckets).collect()
    frequent = np.array([r.anchor for r in often], np.int64).view(np.uint64)

    found = "doc long, name long, repeats boolean"
    gone, still = (F.collect_list(F.when(c, F.col("name"))) for c in (F.col("repeats"), ~F.col("repeats")))
    runs = (texts.mapInArrow(_name_runs(length, buckets, frequent), SENT).groupBy("bucket")
            .applyInArrow(_compare(frequent), found).groupBy("doc").agg(gone.alias("gone"), still.alias("open")))
    one, two, runs_of, open_of, strings_of = (free_name(docs, n) for n in ("one", "two", "runs_of", "open_of", "strings_of"))
    # Both uses read one shuffle of the texts, so neither may drop rows before it.
    joined = docs.withColumn("text", _packed(F.col("text"))).join(runs.select(F.col("doc").alias(one), F.col("gone").alias(runs_of), F.col("open").alias(open_of)),
                       F.col("doc_id") == F.col(one), "left")
    strings = (joined.select(F.col(one).alias("doc"), "text", F.col(runs_of).alias("gone"), F.col(open_of).alias("open"))
               .mapInArrow(_name_strings(length, buckets), SENT).groupBy("bucket")
               .applyInArrow(_compare(frequent), found).where("repeats").groupBy("doc").agg(gone.alias("gone")))
    joined = (joined.join(strings.select(F.col("doc").alias(two), F.col("gone").alias(strings_of)), F.col("doc_id") == F.col(two), "left")
              .select(*docs.columns, open_of, runs_of, strings_of))
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    return joined.mapInArrow(_cut(length, docs.columns.index("text")), T.StructType(
        [*docs.schema.fields, T.StructField("spans", span), T.StructField("kept", T.BinaryType())]))


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes and more that an earlier one holds."""
    cut = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
