"""Benchmark passages in training documents, found with a suffix automaton.

All normalised benchmark items go into one generalised suffix automaton over words. A document's
words stream through it once; the automaton's state gives the longest passage of any item that ends
at each word. Wherever that length reaches the window, the window's words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.llm.words import SEPARATORS, alnum_words, ascii_lower, free_name
from tessera.session import workspace
from tessera.tables import read_table

ship_by_value(__name__)

WINDOW = 13
#: Benchmark words held in one automaton; a larger benchmark takes several passes over the documents.
WORDS_PER_PASS = 500_000
FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>, longest long"


class PassageIndex:
    """Generalised suffix automaton of benchmark items, with the items owning each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Per state: items whose windows end there, by window length (shorter items are one window).
        self.owners: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state, length = min(window, len(words)), 0, 0
            for word in words:
                state, length = self.step[state][word], length + 1
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    length = size
                    self.owners.setdefault(state, {}).setdefault(size, set()).add(name)
        # Nearest state at or above each one that owns windows.
        self.nearest = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.owners else self.nearest[self.link[state]]

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the strings that end in ``word`` after ``state``."""
        copy = len(self.step)
        self.step.append(dict(self.step[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state != -1 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = len(self.step)
        self.step.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state != -1 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.step[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Marked spans (start, end) of ``words``, the items found, and the longest match."""
        step, link, length, nearest = self.step, self.link, self.length, self.nearest
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = longest = 0
        for i, word in enumerate(words):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state, matched = following, matched + 1
            if matched > longest:
                longest = matched
            owner = nearest[state]
            while owner:
                for size, names in self.owners[owner].items():
                    if size <= matched:
                        items |= names
                        start = i + 1 - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, i + 1))
                owner = nearest[link[owner]]
        return spans, items, longest


def _merged(spans: Iterable) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) if isinstance(s, dict) else tuple(s) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(index: PassageIndex):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series, longest: pd.Series) -> pd.DataFrame:
        rows = []
        for text, old_spans, old_items, old in zip(texts, spans, items, longest, strict=True):
            words = alnum_words(text)
            found, names, most = index.scan(words)
            rows.append((len(words), [{"start": a, "end": b} for a, b in _merged([*found, *old_spans])],
                         sorted(names.union(old_items)), max(most, int(old))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", "longest"])
    return search.asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, marked word spans, item ids, longest match.

    Any window of ``window`` consecutive words of an item counts, and a shorter item as a whole.
    Null and empty texts, on either side, have no words. Items without an id take part under the
    name ``null``; rows of one item_id count as one item. The benchmark is read in parts of about
    ``WORDS_PER_PASS`` words, each part being one pass over the documents.
    """
    workspace(docs.sparkSession)
    size = F.size(F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS))
    parts = -(-(benchmark.agg(F.sum(size)).first()[0] or 0) // WORDS_PER_PASS) or 1
    docs = docs.withColumn(name, F.expr(
        "named_struct('n_words', 0L, 'spans', array_remove(array(named_struct('start', 0L, 'end', 0L)),"
        " named_struct('start', 0L, 'end', 0L)), 'items', array_remove(array(''), ''), 'longest', 0L)"))
    for part in range(parts):
        rows = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
                .where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect())
        index = PassageIndex(((r.item, alnum_words(r.text)) for r in rows), window)
        old = F.col(name)
        docs = docs.withColumn(name, _search(index)(F.col("text"), old["spans"], old["items"], old["longest"]))
        if parts > 1:
            docs = docs.checkpoint()
    return docs


def marked_words(found: Column) -> Column:
    """Number of words inside the marked spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column, share: int = 20) -> Column:
    """True where at least one in ``share`` words is marked."""
    return (marked_words(found) > 0) & (share * marked_words(found) >= found["n_words"])


def cut_spans(text: Column, found: Column, least: int = WINDOW) -> Column:
    """Each text without its marked spans of at least ``least`` words; other texts stay as they are."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found_spans in zip(texts, spans, strict=True):
            long = [s for s in _merged(found_spans) if s[1] - s[0] >= least]
            if long:
                at = [m.span() for m in word.finditer(t)]
                for start, end in reversed(long):
                    t = t[:at[start][0]] + t[at[end - 1][1]:]
            out.append(t)
        return pd.Series(out, dtype=object)
    return cut(text, found["spans"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """Rows of ``docs`` that aren't contaminated, unchanged."""
    name = free_name(docs, "passages")
    return find_passages(docs, benchmark, name).where(~is_contaminated(F.col(name), share)).drop(name)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document: words, marked words, items found, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), "found").select("doc_id", "found")
    col = F.col("found")
    return found.select("doc_id", col["n_words"].alias("n_words"), marked_words(col).alias("n_hit"),
                        F.size(col["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(col["items"], ","), 256).alias("items_sha256"),
                        is_contaminated(col).alias("contaminated"), col["longest"].alias("longest_match"))
