"""Text operators against brute-force versions on small, odd tables. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm import decontaminate, licenses, main_text, ngram_model, secret_scan, simhash, toxicity, url_rules
from tessera.llm.words import alnum_words, free_name, spaced_words

DOCS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e g")]


def words(seed, n, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def test_word_rules():
    assert alnum_words("Ab-c É9_x") == [b"ab", b"c", "É9".encode(), b"x"]
    assert spaced_words("Ab-c\u00a0É\x0bz") == ["ab-c\u00a0É".encode(), b"z"]
    assert alnum_words(None) == spaced_words("") == []


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that cells are split into blocks
    base = words(1, 400)
    rows = list(ODD)
    for k in range(60):
        text = list(base)
        for j in range(k % 12):
            text[(j * 37 + k) % 400] = "new"
        rows.append((100 + k, " ".join(text)))
    rows += [(200 + k, " ".join(words(k, 50))) for k in range(40)]
    fps = [(i, simhash.simhash(t)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (fps[a][1] ^ fps[b][1]).bit_count() <= 4:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    want = Counter((i, least[g]) for (i, _), g in zip(rows, group))
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.drop_near_duplicates(docs.selectExpr("*", "1 as gone", "2 as FP")).collect()
    assert Counter(r.doc_id for r in kept) == Counter([*{i for i in least.values() if i is not None}, None])
    assert kept[0].asDict().keys() == {"doc_id", "text", "gone", "FP"}


def test_simhash_of_long_text_in_steps():
    text = " ".join(words(3, 70_000))
    assert simhash.simhash(text) == simhash.simhash(text.upper()) != 0


def test_passages_match_brute_force():
    r = random.Random(3)
    for _ in range(400):
        items = [(str(k), [b"abc"[x:x + 1] for x in r.choices(range(3), k=r.randrange(9))]) for k in range(r.randrange(1, 5))]
        doc = [b"abcd"[x:x + 1] for x in r.choices(range(4), k=r.randrange(25))]
        spans, found, _ = decontaminate.PassageIndex(items, 4).scan(doc)
        hit, owners = set(), set()
        for name, item in items:
            size = min(4, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(len(doc) - size + 1):
                    if doc[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        owners.add(name)
        assert ({k for a, b in spans for k in range(a, b)}, found) == (hit, owners)


@pytest.mark.parametrize("per_pass", [1_000_000, 20])
def test_contaminated_documents_go(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", per_pass)  # the small limit takes several passes
    item, other = words(5, 30, 10_000), words(6, 300, 10_000)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "short one"), (3, None), (4, "")], "item_id long, text string")
    rows = [*ODD, (10, " ".join(other[:60] + item[:15])), (11, " ".join(other + item[:13])), (12, " ".join(item[:12])), (13, "A SHORT, one!")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert Counter(r.doc_id for r in kept) == Counter(i for i, _ in rows if i not in (10, 13))
    found = decontaminate.find_passages(docs, benchmark, "found")
    cut = {r.doc_id: r.text for r in found.select("doc_id", decontaminate.cut_spans(found.text, found.found).alias("text")).collect()}
    assert cut[11].split() == other and cut[12] == " ".join(item[:12])


def test_contamination_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(spark.createDataFrame(ODD, DOCS), none).count() == len(ODD)
    assert decontaminate.drop_contaminated(spark.createDataFrame([], DOCS), none).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_model_matches_plain_kneser_ney(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "BUCKET_CHARACTERS", 2000)
    monkeypatch.setattr(ngram_model, "COUNT_STEP", 500)
    monkeypatch.setattr(ngram_model, "SCORE_STEP", 70)
    rows = [*ODD, *((k, " ".join(words(k, 150, 60))) for k in range(20, 60)), (70, "x " * 300)]
    texts = [[*spaced_words(t), b"\n"] for _, t in rows]
    seen = Counter(w for t in texts for w in t)
    grams = [g for t in texts for g in zip(*([b""] * (order - 1 - k) + t for k in range(order)))]
    counts = {order: Counter(grams)}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    off = {k: ngram_model.discounts(*(sum(n == m for n in c.values()) for m in (1, 2, 3, 4))) for k, c in counts.items()}
    after = {}
    for c in counts.values():
        for g, n in c.items():
            after.setdefault(g[:-1], []).append(n)

    def chance(gram):
        k = len(gram)
        low = chance(gram[1:]) if k > 1 else 1 / (len(seen) + 1)
        found = after.get(gram[:-1], [])
        if not found:
            return low
        n = counts[k][gram]
        return (n - off[k][min(n, 3)] + sum(off[k][min(m, 3)] for m in found) * low) / sum(found)

    docs = spark.createDataFrame(rows, DOCS)
    model = ngram_model.fit_ngrams(docs, order)
    got = sorted((r.n_tokens, r.score) for r in ngram_model.score_texts(docs, model).collect())
    chances = iter([math.log10(chance(g)) for g in grams])
    want = sorted((len(t), sum(next(chances) for _ in t)) for t in texts)
    assert model.tokens == seen.total() and [n for n, _ in got] == [n for n, _ in want]
    assert sorted(s for _, s in got) == pytest.approx(sorted(s for _, s in want))
    assert sum(chance((b"w2", b"w3", b"w1")[-order + 1:] + (w,)) for w in seen) < 1


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_ngrams_of_many_texts_at_once(step):
    texts = [None, "", "no", "end", "ends\x00 A\tlonger-than-eight\x85 é漢\n", " ", "a a\x00 LONGER-than-eight longer-than-nine!"] * 3
    split = [[b"<", b"<", *spaced_words(t), b">"] for t in texts]
    want = [(k, *row[i:i + 3]) for k, row in enumerate(split) for i in range(len(row) - 2)]
    steps = list(ngram_model._gram_steps([pa.array(texts[:5]), pa.array(["x", *texts[5:]]).slice(1)], 3, step))
    assert all(grams.shape[1] == step for grams, _ in steps[:-1])
    got = [(k, *gram) for grams, numbers in steps for k, gram in zip(numbers.tolist(), grams.T.tolist(), strict=True)]
    pairs = {(word, name) for a, b in zip(want, got, strict=True) for word, name in zip(a[1:], b[1:], strict=True)}
    assert [k for k, *_ in got] == [k for k, *_ in want]
    assert len(pairs) == len({word for word, _ in pairs}) == len({name for _, name in pairs})


def test_scores_use_more_than_one_word_of_context(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["a x b", "c x d"] * 20)], DOCS)
    new = spark.createDataFrame([(1, "a x b"), (2, "a x d")], DOCS)
    score = {r.doc_id: r.score for r in ngram_model.score_texts(new, ngram_model.fit_ngrams(docs)).collect()}
    assert score[1] > score[2] + 0.5


def test_model_of_no_text(spark):
    empty = spark.createDataFrame([], DOCS)
    assert ngram_model.score_texts(empty, ngram_model.fit_ngrams(empty)).count() == 0
    row = ngram_model.score_texts(spark.createDataFrame([(1, "a")], DOCS), ngram_model.fit_ngrams(empty)).first()
    assert (row.n_tokens, row.n_known) == (2, 0)


def test_licenses(spark):
    phrases = "Under the MIT license. Under the -- MIT, license; CC BY-NC"
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"
    rows = [*ODD, (10, phrases), (11, notice), (12, "under the mit")]
    found = {}
    for r in licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, [(s.label, s.exact, s.start) for s in r.spans]))
    assert found[10] == [(11, [("mit", True, 0), ("mit", True, 4), ("cc-by-nc", True, 8)])]
    assert found[11][0][1] == [("mit", False, 0)] and found[12] == [(3, [])]
    assert found[5] == [(6, [])] * 2 and found[1] == found[2] == found[3] == [(0, [])] and len(found[None]) == 1


def test_similar_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    kernel = "modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    want = {gnu.format("", 3): ["gpl-3"], gnu.format("", 2): ["gpl-2"], gnu.format("Lesser ", "2.1"): ["lgpl"], kernel: ["gpl-2"],
            gnu.format("Lesser ", 3): ["lgpl"], cc.format(""): ["cc-by"], cc.format("-ShareAlike"): ["cc-by-sa"],
            cc.format("-NonCommercial"): ["cc-by-nc"], cc.format("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"],
            "Licensed under the GNU General Public License, version 2": ["gpl-2"],
            "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["cc-by-sa"],
            gnu.format("", 3) + " " + cc.format(""): ["gpl-3", "cc-by"]}
    docs = spark.createDataFrame(list(enumerate(want)), DOCS)
    got = {r.doc_id: [s.label for s in r.spans] for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(want.values()))


def test_secrets_are_masked(spark):
    # Keys and numbers below are made up.
    r = random.Random(1)
    rows = [(i, t, None) for i, t in ODD]
    rows += [(100 + k, f'Set token = "{r.getrandbits(160):040x}" here', "src/a.py") for k in range(60)]
    rows += [(200 + k, f"Paid with {r.randrange(10**15, 10**16)} in all", "notes") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' as secrets")
    scored = {x.doc_id: x.secret for x in secret_scan.scan_secrets(docs).collect()}
    assert all(scored[100 + k] and not scored[200 + k] for k in range(60)) and len(scored) == 120
    masked = secret_scan.mask_secrets(docs)
    texts = {x.doc_id: x.text for x in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert texts[100] == 'Set token = "[secret]" here' and texts[1] is None and texts[200] == rows[-60][1]
    assert secret_scan.mask_secrets(docs.limit(0)).count() == 0


def test_every_secret_of_a_word_is_found(spark):
    # Keys, passwords and hashes below are made up.
    key, commit = "ghp_" + "a1B2c3D4e5F6" * 3, "0123456789abcdef0123" * 2
    texts = [f'{{"commit":"{commit}","token":"{key}"}}', f'id="averylongidentifiername",token="{key}"', f"https://user:{key}@host/path",
             f"a=1&token={key}&b=2", f"x|{key}|y", f"{{token:{key}}}", "password=hunter2 and hunter2", 'password: "correcthorse"', "Author: Smithson wrote it"]
    docs = spark.createDataFrame([(k, t, "src/a.py") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {}
    for r in secret_scan.candidates(docs).collect():
        found.setdefault(r.doc_id, {})[r.value] = r.before
    assert all(key in found[k] for k in range(6)) and "commit" not in found[0][key] and "commit" in found[0][commit]
    assert set(found[6]) == {"hunter2"} and set(found[7]) == {"correcthorse"} and 8 not in found
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == texts[0].replace(key, "[secret]") and not any(key in masked[k] for k in (0, 1, 3, 5))
    assert masked[6] == "password=[secret] and hunter2" and masked[7] == 'password: "[secret]"' and masked[8] == texts[8]


def test_toxicity_learns_inflected_insults(spark):
    r = random.Random(2)  # "grubble..." and "snidge" are invented insults
    rows, labels = [], []
    for k in range(400):
        text, toxic = words(k, 60, 3000), int(k % 4 == 0)
        for _ in range(3 * toxic):
            text.insert(r.randrange(60), r.choice(["snidge", "grubble" + r.choice("abcdefghij") + r.choice("xyz")]))
        rows.append((k, " ".join(text)))
        labels.append((k, toxic))
    docs = spark.createDataFrame(rows + [(None, None), (900, "")], DOCS)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:300] + [(None, 1), (5, None)], "doc_id long, toxic int"))
    right = [(model.score(t) >= 0.7) == bool(y) for (_, t), (_, y) in zip(rows[300:], labels[300:])]
    assert sum(right) >= 97
    kept = toxicity.drop_toxic(docs.selectExpr("*", "1 as toxicity"), model)
    assert kept.columns == ["doc_id", "text", "toxicity"] and kept.where("text is null or text = ''").count() == 2
    untrained = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert untrained.score("snidge") < 0.1


def test_url_rules(spark):
    urls = [("http://A.example.ORG/fr/2?x", "a.example.org", "/fr/2", "org/", "allow"),
            ("x://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
            ("x://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"), ("x://b.com/de/1#a", "b.com", "/de/1", "com/de/", "block"),
            ("x://example.org", "example.org", "", None, "allow"), (None, "", "", None, "allow"), ("no/url", "", "", None, "allow")]
    pages = spark.createDataFrame([(k, u[0]) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r[1:] for r in url_rules.judge_urls(pages).collect()}
    assert got == {k: u[1:] for k, u in enumerate(urls)}
    labelled = spark.createDataFrame([(f"http://s{k}.net/{'spam' if k % 2 else 'news'}/{k}", "block" if k % 2 else "allow")
                                      for k in range(60)], "url string, verdict string")
    new = spark.createDataFrame([(1, "http://q.net/spam/x"), (2, "http://q.net/news/x")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(new, (), labelled).collect()} == {1: "block", 2: "allow"}
    assert url_rules.judge_urls(new.limit(0)).count() == 0


def test_main_text():
    page = """<!DOCTYPE html><title>T</title><body class="with-sidebar"><header><h1>Site</h1></header><nav><a>Menu</a></nav>
        <div class="content"><h2>Head &amp; line</h2><p>First, a long sentence; and more.
        Then more.<p>Short.<ul><li>one<li><b>two</ul><div class="ad-slot">buy</div><p>Another, with <a href='x>y'>links</a>&nbsp;too.</div>
        <div id="comments"><p>I think, this comment is very long, with commas, and longer than the page itself, by far, I think.</p></div>
        <footer>&copy;</footer><script>var a = "<p>no</p>"</script>"""
    assert main_text.main_text(page).split("\n") == [
        "Head & line", "First, a long sentence; and more. Then more.", "Short.", "one", "two", "Another, with links too."]
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""
    assert main_text.main_text("plain <text") == "plain" and main_text.main_text("<p>a<!-- open") == "a"
    assert len(main_text.main_text("<article>" + "<p>long text, yes." * 20_000)) == 20_000 * 16 - 1


def test_main_text_without_article_element():
    long = "A long sentence, with commas; and more of it, again and again. " * 6
    side = "<div class='sidebar'><p>Buy this, now.</p></div>"
    page = f"<body><div><h1>Title</h1><div class=wrap><div class=entry><p>{long}<p>{long}</div></div></div>{side}"
    assert main_text.main_text(page).split("\n") == ["Title", long.strip(), long.strip()]
    parts = f"<section><p>{long * 2}</p></section>" * 10 + f"<section><p>{long}</p></section>"
    for page in (f"<body><div>{parts}</div>{side}", f"<body><div><section>{f'<p>{long}</p>' * 20}</section><section><p>{long}</p></section></div>{side}", parts):
        assert main_text.main_text(page).replace("\n", " ").count("A long sentence") == page.count("A long sentence")
        assert "Buy" not in main_text.main_text(page)


def test_free_name(spark):
    assert free_name(spark.range(1).selectExpr("id as A", "id as a_"), "a") == "a__"
