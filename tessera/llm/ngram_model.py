"""Language-model scores from an interpolated modified Kneser-Ney n-gram model, of trigrams by default.

Spark counts the n-grams of the whole training text, and derives each lower order from the distinct
n-grams of the order above it. Words are 64-bit hashes, and counts travel as packed arrays: each task
sends one block per bucket, not one row per n-gram. A bucket holds all n-grams with the same last
context word, so that nearly all lower orders are derived in place, without a shuffle of their own.

The model is a set of sorted hash tables in the shared work folder, a few files per bucket, which the
scoring tasks map into memory. N-grams of rare contexts are sorted by context, whose sums are taken from
them; those of common contexts are sorted by their own hashes, and the sums of these contexts are stored.
So few keys share a place, and none is searched for. No task holds more than one bucket's counts or one
step of n-grams.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.llm.words import in_fold
from tessera.session import fresh_path
from tessera.tables import read_table, spread

ship_by_value(__name__)

ORDER = 3
START, END = np.uint64(1), np.uint64(2)  # before the first word, and after the last
#: Characters of training text for each bucket of bigrams, and words held at once while counting and scoring.
BUCKET_CHARACTERS = 60_000_000
COUNT_STEP, SCORE_STEP = 4_000_000, 500_000
#: Words known to all tasks, which blocks name by number and not by hash.
COMMON_WORDS = 65_536
#: Contexts with more n-grams than this have their sums stored.
FEW = 8
#: Bits of a stored key that follow those of its place, and how many of them an n-gram sorted by context takes
#: from its last word. A false match takes an unknown key that agrees in all of them with one at its place.
KEPT_BITS, WORD_BITS = 40, 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACED = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256)).lower()
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(29))) * _MIX + word
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _key(grams: np.ndarray) -> np.ndarray:
    """One hash per n-gram; ``grams`` has a row for each word position. A single word is its own key."""
    return reduce(_pair, grams)


def _place(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key % np.uint64(buckets)).astype(np.int64)


def _match(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _bucket(grams: np.ndarray, buckets: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's bucket, and whether it is the n-gram's own.

    The bucket is that of the last context word. Where that is very frequent, more words before it
    count, and if the whole context is very frequent, its n-grams are spread by their own hashes.
    """
    key, own = _key(grams), np.ones(grams.shape[1], bool)
    for length in range(len(grams) - 1, 0, -1):
        context = _key(grams[-1 - length:-1])
        often = _match(frequent, context)[1]
        key, own = np.where(often, key, context), own & often
    return _place(key, buckets), own


def _shift(number: int) -> np.uint64:
    return np.uint64(64 - number)


def _place_bits(size: int) -> int:
    """Leading key bits that tell four to eight of ``size`` keys from the others."""
    return min(max((size // 8).bit_length(), 1), 24)


def _sort_key(context: np.ndarray, word: np.ndarray, bits: int) -> np.ndarray:
    """Keys that stand together for n-grams of one context, in a table whose places take ``bits``."""
    low = _shift(bits + KEPT_BITS - WORD_BITS)
    return context >> low << low | _pair(word, word) >> _shift(WORD_BITS) << _shift(bits + KEPT_BITS)


def _word_hashes(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word between white space, and how many words each text has; ``ends`` is where the texts end.

    All words are hashed together, eight bytes at a time, which costs a small part of a loop over words.
    """
    letters = np.frombuffer(text.translate(_SPACED) + bytes(16 - len(text) % 8), np.uint8)
    inside = letters[:len(text)] != 0x20
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(text))]  # words don't go on in the next text
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    at, left = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    left -= at
    size, hashes, going, eights = left.astype(np.uint64), np.zeros(len(at), np.uint64), None, letters.view(np.uint64)
    while len(at):
        place, shift = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        part = eights[place] >> shift | eights[place + 1] << np.uint64(1) << (np.uint64(63) - shift)
        part &= _FIRST_BYTES[np.minimum(left, 8)]
        if going is None:
            hashes, more = _pair(hashes, part), np.flatnonzero(left > 8)
            going = more
        else:
            hashes[going] = _pair(hashes[going], part)
            more = np.flatnonzero(left > 8)
            going = going[more]
        at, left = at[more] + 8, left[more] - 8
    return _pair(hashes, size), counts


def _texts(column: pa.Array, size: int):
    """(bytes, ends) of consecutive texts of about ``size`` bytes in all; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        part = column.buffers()[2]
        yield part[offsets[at]:offsets[end]].to_pybytes() if part else b"", offsets[at + 1:end + 1] - offsets[at]
        at = end


def _gram_steps(columns, order: int, step: int):
    """(n-grams, text number) arrays of ``step`` tokens, each text closed by an end token; the last may be shorter."""
    tokens, numbers, held, number = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0, 0

    def block(size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``size`` tokens and their texts; the others stay, with the context of their first."""
        row, of = np.concatenate(tokens), np.concatenate(numbers)
        at = np.flatnonzero(row != START)
        at = at[of[at] >= 0][:size]
        tokens[:], numbers[:] = [row[at[-1] + 2 - order:]], [of[at[-1] + 2 - order:].copy()]
        numbers[0][:order - 1] = -1  # context only
        return np.stack([row[at + k] for k in range(1 - order, 1)]), of[at]

    for column in columns:
        for text, ends in _texts(column, step):
            hashes, counts = _word_hashes(text, ends)
            row = np.full(len(hashes) + order * len(counts), START)
            close = np.cumsum(counts + order) - 1
            row[close] = END
            inner = np.ones(len(row), bool)
            inner[(close - counts)[:, None] - np.arange(1, order)] = inner[close] = False
            row[inner] = hashes
            of = np.repeat(np.arange(number, number + len(counts), dtype=np.int32), counts + order)
            number += len(counts)
            for at in range(0, len(row), step):
                tokens.append(row[at:at + step])
                numbers.append(of[at:at + step])
                held += np.count_nonzero(tokens[-1] != START)
                if held >= step:
                    held -= step
                    yield block(step)
    if held:
        yield block(held)


def _distinct(key: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, in key order, and the sums of each row of ``values`` over it."""
    order = np.argsort(key)
    ranked = key[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return order[starts], np.stack([np.add.reduceat(v[order].astype(np.int64), starts) for v in values])


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of any lengths as one compressed block, in which like bytes of all numbers stand together."""
    planes = [np.ascontiguousarray(a).reshape(-1, 1).view(np.uint8).T.ravel() for a in arrays]
    batch = pa.record_batch([pa.ListArray.from_arrays(pa.array([0, p.size], pa.int32()), pa.array(p)) for p in planes],
                            [f"{k} {a.dtype.str}" for k, a in enumerate(arrays)])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(block: pa.BinaryScalar) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
    types = [np.dtype(name.split()[1]) for name in batch.schema.names]
    return [column.values.to_numpy().reshape(t.itemsize, -1).T.copy().view(t).ravel()
            for column, t in zip(batch.columns, types, strict=True)]


ROWS = "bucket int, kind string, level int, path string, tallies array<long>, block binary"
ROW_TYPES = (pa.int32(), pa.string(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.binary())


def _table(rows: list[tuple]) -> pa.Table:
    names = [column.split()[0] for column in ROWS.split(", ")]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, ROW_TYPES, strict=True)], names)


def _by_bucket(bucket: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """(bucket, where it stands in ``bucket``) for each bucket found."""
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
    ranked = bucket[order]
    starts = np.flatnonzero(np.diff(ranked, prepend=-1))
    return [*zip(ranked[starts].tolist(), np.split(order, starts[1:]), strict=True)] if len(bucket) else []


def _gram_blocks(grams: np.ndarray, values: np.ndarray, bucket: np.ndarray, buckets: int, common: np.ndarray) -> list[tuple]:
    """n-grams with the times they were seen and their distinct words before, one row per bucket.

    Words are numbered, first those in ``common``, then the block's others. N-grams are sorted by
    their last context words, so that differences of these numbers are small.
    """
    rows = []
    for b, part in _by_bucket(bucket, buckets):
        words, ids = np.unique(grams[:, part], return_inverse=True)
        at, known = _match(common, words)
        ids = np.where(known, at, len(common) + np.cumsum(~known) - 1)[ids].reshape(len(grams), -1)
        ranked = np.argsort(ids[max(-2, -len(ids))] << 32 | ids[max(-3, -len(ids))])
        ids = ids.astype(np.uint32)
        ids = ids[:, ranked]
        ids[:-1] = np.diff(ids[:-1], prepend=np.uint32(0))
        rows.append((b, "grams", len(grams), None, None, _pack(
            np.diff(words[~known], prepend=np.uint64(0)), ids, values[:, part][:, ranked].astype(np.uint32))))
    return rows


def _read_grams(block: pa.BinaryScalar, level: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, ids, values = _unpack(block)
    ids = ids.reshape(level, -1)
    ids[:-1] = np.cumsum(ids[:-1], 1, dtype=np.uint32)
    return np.concatenate([common, np.cumsum(words, dtype=np.uint64)])[ids], values.reshape(2, -1)


def _count_grams(order: int, buckets: int, frequent: np.ndarray, common: np.ndarray):
    def count(batches):
        for grams, _ in _gram_steps((batch.column("text") for batch in batches), order, COUNT_STEP):
            first, seen = _distinct(_key(grams), np.ones((1, grams.shape[1]), np.int8))
            grams = grams[:, first]
            rows = _gram_blocks(grams, np.concatenate([seen, np.ones_like(seen)]), _bucket(grams, buckets, frequent)[0], buckets, common)
            yield from _table(rows).to_batches()
    return count


def _save(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write a table of keys; a repeated task writes another file and only one is reported.

    Keys are sorted. Their leading bits are kept as the places where they change, and the next 40 in
    five bytes. Values take one byte each; columns with a larger one are kept whole in a list of their own.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[:, order]
    large, bits = np.flatnonzero((values >= 255).any(0)), _place_bits(len(keys))
    starts = np.concatenate([[0], np.cumsum(np.bincount((keys >> _shift(bits)).astype(np.int64), minlength=1 << bits))])
    kept = keys << np.uint64(bits) >> _shift(KEPT_BITS)
    parts = (np.array([len(keys), len(values), len(large)]), large, values[:, large].astype(np.int64), starts.astype(np.uint32),
             (kept >> np.uint64(8)).astype(np.uint32), kept.astype(np.uint8), np.minimum(values, 255).astype(np.uint8))
    path = f"{folder}/{uuid.uuid4().hex}.npy"
    fs, inner = pafs.FileSystem.from_uri(path)
    fs.create_dir(inner.rsplit("/", 1)[0])
    with fs.open_output_stream(inner) as out:
        np.lib.format.write_array(out, np.concatenate([np.ascontiguousarray(p).reshape(-1).view(np.uint8) for p in parts]), allow_pickle=False)
    return path


def _map(path: str) -> np.ndarray:
    """A saved array, mapped from the shared folder, or from a passing copy if that isn't a file system."""
    fs, inner = pafs.FileSystem.from_uri(path)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.load(inner, mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy, fs.open_input_stream(inner) as source:
        while chunk := source.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


class _Table:
    """A saved table, mapped into memory."""

    def __init__(self, path: str):
        data, at = _map(path).view(np.ndarray), 24
        self.size, width, large = (int(x) for x in data[:24].view(np.int64))

        def part(count: int, kind: type) -> np.ndarray:
            nonlocal at
            at += count * np.dtype(kind).itemsize
            return data[at - count * np.dtype(kind).itemsize:at].view(kind)

        self.large, self.whole = part(large, np.int64), part(width * large, np.int64).reshape(width, large)
        self.bits = _place_bits(self.size)
        self.starts, self.high, self.low = part((1 << self.bits) + 1, np.uint32), part(self.size, np.uint32), part(self.size, np.uint8)
        self.small = part(width * self.size, np.uint8).reshape(width, self.size)

    def _near(self, key: np.ndarray, ignored: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of keys and places in the table that agree in all but ``ignored`` kept bits, and those in which they differ."""
        top = (key >> _shift(self.bits)).astype(np.int64)
        first = self.starts[top].astype(np.int64)
        several = self.starts[top + 1] - first
        number = np.repeat(np.arange(len(key)), several)
        place = np.arange(len(number)) + np.repeat(first - np.cumsum(several) + several, several)
        kept = key << np.uint64(self.bits) >> _shift(KEPT_BITS)
        other = self.high[place] ^ (kept >> np.uint64(8)).astype(np.uint32)[number]
        near = np.flatnonzero(other < 1 << max(ignored - 8, 0))
        number, place = number[near], place[near]
        other = other[near].astype(np.int64) << 8 | self.low[place] ^ kept.astype(np.uint8)[number]
        return number, place, other

    def _values(self, at: np.ndarray) -> np.ndarray:
        values = self.small[:, at].astype(np.int64)
        full = np.flatnonzero((values == 255).any(0))
        values[:, full] = self.whole[:, np.searchsorted(self.large, at[full])]
        return values

    def add(self, sums: np.ndarray, column: np.ndarray, key: np.ndarray) -> None:
        """Add each key's values to its column of ``sums``; unknown keys add nothing. Columns are distinct."""
        number, place, other = self._near(key, 0)
        if other.any():
            number, place = number[other == 0], place[other == 0]
        at = column[number]
        for row, values in zip(sums, self._values(place), strict=True):
            row[at] += values

    def in_context(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Each n-gram's count, its context's total, and how many n-grams of the context count one, two and more."""
        number, place, other = self._near(_sort_key(context, word, self.bits), WORD_BITS)
        count = self._values(place)[0]
        weights = (np.where(other == 0, count, 0), count, count == 1, count == 2, count > 2)
        return np.stack([np.bincount(number, w, len(context)) for w in weights]).astype(np.int64)


def _tally(values: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _merge_grams(folder: str, order: int, level: int, buckets: int, frequent: np.ndarray, common: np.ndarray):
    """Save one bucket's n-grams of one level, and of all lower levels whose n-grams are in the same bucket.

    The highest level counts how often an n-gram was seen, the others how many distinct words stand
    before it. N-grams of lower levels that belong to other buckets are passed on, in the end all words.
    Very frequent contexts are spread over buckets, so their sums are completed at the last level.
    """
    def merge(table: pa.Table) -> pa.Table:
        bucket, rows, blocks, sums = table.column("bucket")[0].as_py(), [], [], []
        for k, (kind, at) in enumerate(zip(table.column("kind").to_pylist(), table.column("level").to_pylist(), strict=True)):
            if kind == "grams" and at == level:
                blocks.append(_read_grams(table.column("block")[k], level, common))
            elif kind == "frequent" and level == 1:
                sums.append(_unpack(table.column("block")[k]))
            else:
                rows.append(tuple(table.slice(k, 1).to_pylist()[0].values()))
        if sums:
            first, stats = _distinct(keys := np.concatenate([k for k, _ in sums]), np.concatenate([s.reshape(4, -1) for _, s in sums], 1))
            rows.append((bucket, "frequent", 0, None, None, _pack(keys[first], stats)))
        if not blocks:
            return _table(rows)
        grams, values = (np.concatenate(x, 1) for x in zip(*blocks, strict=True))
        del blocks
        while grams.size:
            first, values = _distinct(_key(grams), values)
            grams = grams[:, first]
            if len(grams) == 1:
                seen, before = values
                rows.append((bucket, "words", 1, _save(folder, grams[0], values),
                             [int(seen.sum()), len(seen), int(before.sum()), *_tally(before)], None))
                break
            now, count, context = len(grams), values[0] if len(grams) == order else values[1], _key(grams[:-1])
            ranked = np.argsort(context)
            starts = np.flatnonzero(np.diff(context[ranked], prepend=~context[ranked[:1]]))
            first, size = ranked[starts], np.diff(starts, append=len(ranked))
            own = _bucket(grams[:, first], buckets, frequent)[1]
            rare = np.zeros(len(ranked), bool)
            rare[ranked] = np.repeat(~own & (size <= FEW), size)
            tallies = _tally(count)
            if rare.any():
                bits = _place_bits(int(rare.sum()))
                path = _save(folder, _sort_key(context[rare], grams[-1, rare], bits), count[None, rare])
                rows.append((bucket, "rare", now, path, None, None))
            path = None if rare.all() else _save(folder, _pair(context[~rare], grams[-1, ~rare]), count[None, ~rare])
            rows.append((bucket, "ngrams", now, path, tallies, None))
            ranked = ranked[~rare[ranked]]
            keep = own | (size > FEW)
            first, size, own = first[keep], size[keep], own[keep]
            starts, listed = np.cumsum(size) - size, count[ranked]
            stats = np.stack([np.add.reduceat(x.astype(np.int64), starts) for x in (listed, listed == 1, listed == 2, listed > 2)]
                             if len(starts) else np.zeros((4, 0), np.int64))
            many, context = ~own, context[first]
            if many.any():
                rows.append((bucket, "contexts", now, _save(folder, context[many], stats[:, many]), None, None))
            for b in np.unique(_place(context[own], buckets)):
                part = own & (_place(context, buckets) == b)
                rows.append((int(b), "frequent", now, None, None, _pack(context[part], stats[:, part])))
            grams, values = grams[1:], np.stack([values[0], np.ones_like(count)])
            place, own = _bucket(grams, buckets, frequent)
            if own.any():
                first, sent = _distinct(_key(grams[:, own]), values[:, own])
                rows += _gram_blocks(grams[:, own][:, first], sent, place[own][first], buckets, common)
            grams, values = grams[:, ~own], values[:, ~own]
        return _table(rows)
    return merge


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many counts are 1 to 4."""
    y = n1 / max(n1 + 2 * n2, 1)
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(float(np.clip(d, 0.05, k + 0.95)) for k, d in enumerate(raw))])


@dataclass
class NgramModel:
    """Paths and totals of a trained model; scoring tasks open the tables when they first need them."""

    order: int
    buckets: int
    frequent: np.ndarray
    tables: dict[tuple[str, int], dict[int, list[str]]] = field(default_factory=dict)  # by kind and level, then by bucket
    #: Sorted keys and statistics of the frequent contexts.
    frequent_stats: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0, np.uint64), np.zeros((4, 0), np.int64)))
    tokens: int = 0
    vocabulary: int = 0
    continuations: int = 0
    discounts: dict[int, np.ndarray] = field(default_factory=dict)  # by level
    rest: float = 1.0  # share of the lowest order that goes to all words alike

    def _open(self, kind: str, level: int, bucket: int) -> list[_Table]:
        held = self.__dict__.setdefault("_held", {})
        if (kind, level, bucket) not in held:
            held[kind, level, bucket] = [_Table(path) for path in self.tables.get((kind, level), {}).get(bucket, ())]
        return held[kind, level, bucket]

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Per n-gram: its count, its context's total, and how many n-grams of the context count one, two and more."""
        level, context = len(grams), _key(grams[:-1])
        order = np.argsort(context)  # so that near keys are looked up one after the other
        grams, context = grams[:, order], context[order]
        bucket, own = _bucket(grams, self.buckets, self.frequent)
        parts = _by_bucket(bucket, self.buckets)
        ranked = np.concatenate([part for _, part in parts])
        order, context, word, own = order[ranked], context[ranked], grams[-1, ranked], own[ranked]
        found, end = np.zeros((5, len(context)), np.int64), 0
        if len(self.frequent_stats[0]) and own.any():
            at, known = _match(self.frequent_stats[0], context[own])
            found[1:, own] = np.where(known, self.frequent_stats[1][:, at], 0)
        for b, part in parts:
            at = slice(end, end := end + len(part))
            before, last, here, other = context[at], word[at], found[:, at], np.flatnonzero(~own[at])
            for table in self._open("contexts", level, b):
                table.add(here[1:], other, before[other])
            many = here[1] > 0
            asked, rare = np.flatnonzero(many), other[~many[other]]
            for table in self._open("ngrams", level, b):
                table.add(here[:1], asked, _pair(before[asked], last[asked]))
            for table in self._open("rare", level, b):
                here[:, rare] += table.in_context(before[rare], last[rare])
        result = np.empty_like(found)
        result[:, order] = found
        return result

    def words(self, word: np.ndarray) -> np.ndarray:
        """Per word: times it was seen, and distinct words before it."""
        found = np.zeros((2, len(word)), np.int64)
        for b, part in _by_bucket(_place(word, self.buckets), self.buckets):
            for table in self._open("words", 1, b):
                table.add(found, part, word[part])
        return found

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: times its word was seen, log10 under add-one counts, and log10 under the model."""
        words, place = np.unique(grams[-1], return_inverse=True)
        seen, before = self.words(words)
        base = np.log10((seen + 1) / (self.tokens + self.vocabulary + 1))
        chance = ((before - self.discounts[1][np.minimum(before, 3)]) / max(self.continuations, 1)
                  + self.rest / (self.vocabulary + 1))[place]
        for level in range(2, self.order + 1):
            off = self.discounts[level]
            count, total, *few = self.counts(grams[-level:])
            taken = sum(d * n for d, n in zip(off[1:], few, strict=True))  # a matrix product would start threads of its own
            share = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
            chance = (count - off[np.minimum(count, 3)]) / np.maximum(total, 1) + share * chance
        return seen[place], base[place], np.log10(chance)


def fit_ngrams(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all texts of ``docs`` (text); a word's context is the ``order`` - 1 words before it, at least one.

    Null and empty texts hold one end token.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    folder = fresh_path(spark, "ngram-model")
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    buckets = max(1, -(-size * (order - 1) // BUCKET_CHARACTERS))

    def usual(batches):
        for batch in batches:
            for grams, _ in _gram_steps([batch.column("text")], order, COUNT_STEP):
                for length in range(1, order):
                    context, n = np.unique(_key(grams[-1 - length:-1]), return_counts=True)
                    top = np.argsort(-n, kind="stable")[:max(4 * buckets, (n > 1).sum() if length == 1 else 0)][:COMMON_WORDS]
                    yield pa.RecordBatch.from_pydict({"length": np.full(len(top), length), "context": context[top].view(np.int64),
                                                      "n": n[top], "of": np.full(len(top), grams.shape[1])})

    # Which words are common, and which contexts so frequent that their n-grams need spreading, is read
    # off some texts. It only decides how and where counts are kept, never what they are.
    some = docs.select("text").sample(min(1.0, 2000 / max(rows, 1)), seed=5)
    most = 8 * buckets * (order - 1)
    often = (some.mapInArrow(usual, "length long, context long, n long, of long").groupBy("length", "context")
             .agg(F.sum("n").alias("n"), (F.sum("n") / F.sum("of")).alias("share"))
             .where((F.col("length") == 1) | (F.col("share") > 1 / (8 * buckets)))
             .orderBy(F.desc("n")).limit(COMMON_WORDS + most).toPandas())
    hashes = lambda rows: rows["context"].to_numpy(np.int64).view(np.uint64)
    starts = [int(_key(np.full((length, 1), START))[0]) for length in range(1, order)]
    frequent = np.unique(np.concatenate([hashes(often[often["share"] > 1 / (8 * buckets)][:most]), np.array(starts, np.uint64)]))
    common = np.unique(np.concatenate([hashes(often[often["length"] == 1][:COMMON_WORDS]), np.array([START, END])]))

    parts = docs.select("text").mapInArrow(_count_grams(order, buckets, frequent, common), ROWS)
    for level in range(order, 0, -1):
        parts = parts.groupBy("bucket").applyInArrow(_merge_grams(folder, order, level, buckets, frequent, common), ROWS)
    done = parts.collect()  # a few rows per bucket
    model = NgramModel(order, buckets, frequent)
    for r in done:
        if r.path:
            model.tables.setdefault((r.kind, r.level), {}).setdefault(r.bucket, []).append(r.path)
    if sums := [_unpack(pa.scalar(bytes(r.block), pa.binary())) for r in done if r.kind == "frequent"]:
        keys, stats = np.concatenate([k for k, _ in sums]), np.concatenate([s.reshape(4, -1) for _, s in sums], 1)
        model.frequent_stats = keys[np.argsort(keys)], stats[:, np.argsort(keys)]
    total = lambda kind, level, n: np.sum([r.tallies for r in done if (r.kind, r.level) == (kind, level)] or [[0] * n], 0)
    model.tokens, model.vocabulary, model.continuations, *few = (int(x) for x in total("words", 1, 7))
    model.discounts = {1: discounts(*few), **{k: discounts(*total("ngrams", k, 4)) for k in range(2, order + 1)}}
    if model.continuations:
        more = model.vocabulary - few[0] - few[1]
        model.rest = float(np.dot(model.discounts[1][1:], [few[0], few[1], more])) / model.continuations
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score, perplexity) of every whole text of ``docs``."""
    def score(batches):
        for batch in batches:
            sums = np.zeros((batch.num_rows, 4))
            for grams, number in _gram_steps([batch.column("text")], model.order, SCORE_STEP):
                seen, base, scores = model.score(grams)
                for k, x in enumerate((np.ones(len(number)), seen > 0, base, scores)):
                    sums[:, k] += np.bincount(number, x, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(sums[:, k].astype(np.int64)) for k in (0, 1)), pa.array(sums[:, 2]),
                 pa.array(sums[:, 3]), pa.array(10 ** np.minimum(-sums[:, 3] / sums[:, 0], 300))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def run_ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those outside the held-out fold (crc32 modulo 7 is 2)."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = fit_ngrams(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
