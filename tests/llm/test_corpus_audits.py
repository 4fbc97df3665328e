"""Repeated passages, the manifest and source divergence against plain versions, on small texts made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import divergence, manifest, repeats

ROWS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def made_up_docs(n=120, seed=3):
    """Texts that share passages, copies, long runs of one character, other alphabets and empty ones."""
    r = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "señor", "мир", "x", "the", "of", "\n", "delta-9", "文字"]
    passages = [" ".join(r.choices(words, k=r.randrange(8, 60))) for _ in range(12)]
    texts = [" ".join(r.choice(passages)[r.randrange(9):] if r.random() < 0.4 else r.choice(words) for _ in range(r.randrange(1, 25)))
             for _ in range(n)]
    texts[10:14] = ["", None, " " * 300, "ab" * 200]
    texts[40:44] = [texts[3], texts[3] + "!", " " * 120, "zz" + "ab" * 60]
    sources = [None, "", "a", "b", "é", "a", "a"]
    return [(7 * k % 1009, r.choice(sources), r.choice(["en", "en", None]), r.choice([None, k]), t) for k, t in enumerate(texts)]


# Repeated passages

def plain_cut(rows, length):
    first, out = {}, {}
    for doc, text in rows:
        for p in range(len(text) - length + 1):
            part = text[p:p + length]
            first[part] = min(doc, first.get(part, doc))
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if first[text[p:p + length]] < doc:
                gone[p:p + length] = True
        turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
        out[doc] = [tuple(map(int, t)) for t in turns.reshape(-1, 2)], bytes(np.frombuffer(text, np.uint8)[~gone])
    return out


@pytest.mark.parametrize("length", [50, 7, 2])
def test_repeated_bytes_equal_the_plain_version(spark, length):
    rows = made_up_docs(60 if length < 50 else 120)
    docs = spark.createDataFrame(rows, ROWS).repartition(5)
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.cut_repeats(docs, length).collect()}
    want = plain_cut([(r[0], (r[4] or "").encode()) for r in rows], length)
    assert got == want and sum(len(spans) for spans, _ in want.values()) > 20


def test_texts_in_pieces_and_common_anchors_change_nothing(spark, monkeypatch):
    r = random.Random(8)
    phrase = "a very common phrase stands in most of the texts "
    texts = ["".join(r.choice([phrase, phrase[:40], f"{r.random()} ", "word " * 9]) for _ in range(40)) for _ in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for name, value in (("STEP", 700), ("HELD", 900), ("BUCKET_BYTES", 20_000)):
        monkeypatch.setattr(repeats, name, value)
    got = {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.cut_repeats(docs).collect()}
    assert got == plain_cut([(k, t.encode()) for k, t in enumerate(texts)], 50)


def test_repeats_with_odd_ids_and_columns(spark):
    text = "the same words stand in all of these made-up texts, once and again"
    docs = spark.createDataFrame([(4, text, 1), (4, text, 2), (9, text, 3), (None, text, 4), (None, None, 5)], "doc_id long, text string, KEPT int")
    found = repeats.cut_repeats(docs.selectExpr("*", "KEPT as one", "KEPT as doc"))
    assert found.columns == ["doc_id", "text", "one", "doc", "spans", "kept"]
    assert {r.one: len(r.kept) for r in found.collect()} == {1: len(text), 2: len(text), 3: 0, 4: len(text), 5: 0}
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.cut_repeats(docs, 1)


def test_repeats_report(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    want = {d: (spans, kept) for d, (spans, kept) in plain_cut([(r.doc_id, (r.text or "").encode()) for r in docs], 50).items()}
    sizes = {r.doc_id: len((r.text or "").encode()) for r in docs}
    got = {r.doc_id: tuple(r)[1:] for r in repeats.run_repeats(spark, small_dir).collect()}
    assert got == {d: (sizes[d], sizes[d] - len(kept), len(spans), hashlib.sha256(kept).hexdigest()) for d, (spans, kept) in want.items()}


# Manifest

def plain_tree(nodes, fan_out):
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, a in enumerate(at):
            start = a - a % fan_out
            steps[k].append(("".join(nodes[start:a]), "".join(nodes[a + 1:start + fan_out])))
        at = [a // fan_out for a in at]
        nodes = [sha(*nodes[k:k + fan_out]) for k in range(0, len(nodes), fan_out)]
    return nodes[0], steps


def plain_proofs(rows, fan_out=3):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    leaf = lambda row: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sorted(by_source[s], key=lambda r: r[0])], fan_out) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order], fan_out)
    return {row[0]: (leaf(row), trees[s][0], root, steps + upper[k])
            for k, s in enumerate(order) for row, steps in zip(sorted(by_source[s], key=lambda r: r[0]), trees[s][1], strict=True)}


@pytest.mark.parametrize("fan_out, every", [(3, 5), (2, 2), (3, 1)])
def test_proofs_equal_the_plain_tree(spark, fan_out, every):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    digest = manifest.row_digest(*[docs[c] for c in docs.columns])
    proofs = manifest.merkle_proofs(docs, digest, fan_out=fan_out, every=every)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in proofs.collect()}
    assert got == plain_proofs(rows, fan_out)
    assert proofs.where(manifest.fold(proofs.leaf, proofs.proof) != proofs.root).count() == 0


def test_manifest_of_odd_tables(spark):
    prove = lambda docs: manifest.merkle_proofs(docs, manifest.row_digest(docs.doc_id, docs.text)).collect()
    docs = spark.createDataFrame([(5, "t", "s"), (5, "t", "s"), (None, None, "s"), (None, "u", "s")], "doc_id long, text string, source string")
    found = prove(docs.selectExpr("*", "1 as tree", "2 as node"))
    assert len(found) == 4 and len({r.root for r in found}) == 1
    assert prove(docs.limit(0)) == []
    lone, = prove(docs.limit(1))
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []


def test_manifest_report_finds_changed_texts(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    want, texts = plain_proofs(rows), {r[0]: r[4] or "" for r in rows}
    for r in manifest.run_manifest(spark, small_dir).collect():
        leaf, subroot, root, steps = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, sha(*[a + b for a, b in steps]))
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in texts[r.doc_id]
        assert r.verified == (not changed) == (r.folded_root == root)


# Divergence

def plain_divergence(rows, least=3, top=200):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= least]
        sources = [s for of, s in counts if of == lang]

        def shares(tally):
            total = sum(tally[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (tally[t] + 1) // total for t in kept}
        each = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(gap(each[s][t], each[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-gap(each[s][t], usual[t]), t) for t in kept if counts[lang, s][t] and each[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_the_plain_version(spark, monkeypatch):
    r = random.Random(2)
    words = [a + b for a in "abcdefghij" for b in ("", "ro", "Ti", "é", "мир")]
    rows = [(" ".join(r.choices(words[k % 9:], k=r.randrange(40))), r.choice(["en", "de", None]), f"s{r.randrange(12)}") for k in range(200)]
    rows += [(None, "en", None), ("", "xx", "alone"), ("...", "xx", "other"), ("A a a", "yy", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as row", "2 as share").repartition(3)
    want = plain_divergence(rows)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want
    for name, value in (("ROWS", 4), ("COLUMNS", 8), ("HELD", 50), ("VISITED", 30)):
        monkeypatch.setattr(divergence, name, value)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_zero_quadrants_cost_no_visits():
    r = np.random.default_rng(1)
    left, right = (np.where(r.random((5, 300)) < 0.02, r.integers(1000, 9000, (5, 300)), 0) for _ in range(2))
    a, b = r.integers(10, 99, 5), r.integers(10, 99, 5)
    p, q = np.where(left > 0, left, a[:, None])[:, None], np.where(right > 0, right, b[:, None])[None]
    forth, back = divergence.quadtree_gaps(left, right, a, b)
    assert (forth == ((p - q) ** 2 // q).sum(2)).all() and (back == ((p - q) ** 2 // p).sum(2)).all()
    empty = np.zeros((32, 2048), np.int64)
    forth, _ = divergence.quadtree_gaps(empty, empty, np.full(32, 50), np.full(32, 7))
    assert (forth == 2048 * (43 ** 2 // 7)).all()
