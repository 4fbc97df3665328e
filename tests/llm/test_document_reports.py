"""Columns of the document reports against plain versions that share no code with them."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from tessera.llm import decontaminate, licenses, ngram_model, simhash, url_rules
from tessera.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def letters_and_digits(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def between_spaces(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_benchmark_overlap(spark, folder, texts):
    windows = defaultdict(set)
    for r in read_table(spark, folder, "benchmark").collect():
        words = letters_and_digits(r.text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    want = {}
    for doc, text in texts.items():
        words, hit, items = letters_and_digits(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        want[doc] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                     len(hit) > 0 and 20 * len(hit) >= len(words))
    rows = decontaminate.run_decontamination(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == want and len(rows) == len(want)


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = between_spaces(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        ones = Counter(b for h in hashes for b in range(64) if h >> b & 1)
        prints[doc] = sum(1 << b for b, n in ones.items() if 2 * n > len(hashes))
    group = {p: p for p in prints.values()}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p
    known = sorted(group)
    for k, a in enumerate(known):
        for b in known[:k]:
            if (a ^ b).bit_count() <= 4:
                group[top(a)] = top(b)
    least = {}
    for doc, p in prints.items():
        least[top(p)] = min(doc, least.get(top(p), doc))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.run_near_duplicates(spark, folder).collect()}
    assert got == {doc: (f"{p:016x}", least[top(p)]) for doc, p in prints.items()}


def test_base_scores(spark, folder, texts):
    tokens = {doc: [*between_spaces(text), None] for doc, text in texts.items()}  # None ends a text
    counts = Counter(t for doc, words in tokens.items() if fold(doc, 7) != 2 for t in words)
    total = sum(counts.values())
    for r in ngram_model.run_ngram_scores(spark, folder).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(words), sum(counts[t] > 0 for t in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_license_phrases(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.run_licenses(spark, folder).collect():
        words = letters_and_digits(texts[r.doc_id])
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_url_rules(spark, folder):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    urls = {r.page_id: r.url for r in read_table(spark, folder, "pages").select("page_id", "url").collect()}
    for r in url_rules.run_url_rules(spark, folder).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
        host = host.translate(LOWER)
        fits = [(len(h) + len(p), h + p, said) for h, p, said in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        best = max(fits, default=(0, None, None))
        assert (r.host, r.path, r.rule) == (host, path, best[1]) and r.verdict in ([best[2]] if fits else ["allow", "block"])


def test_pipeline_takes_odd_tables(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    kept = corpus_pipeline.run(spark, odd_dir)
    assert kept.columns[:len(docs.columns)] == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and docs.count() / 2 < len(ids) < docs.count()
