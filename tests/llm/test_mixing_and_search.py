"""Source mixing, vector search, components and the whole pipeline on small tables made up here."""

import random

import numpy as np

import corpus_pipeline
from tessera.llm import components, mixing, nearest_vectors


def test_every_prefix_is_within_one_block_of_its_share():
    r = random.Random(4)
    for _ in range(50):
        shares = [r.randrange(1, 40) for _ in range(r.randrange(1, 12))]
        slots, served = sum(shares), [0] * len(shares)
        for t, (s, i) in enumerate(mixing.pfair_slots(shares, 0, served, shares), 1):
            assert i == served[s]
            served = [n + (k == s) for k, n in enumerate(served)]
            assert all(abs(n - t * w / slots) < 1 for n, w in zip(served, shares, strict=True))


def test_final_order_keeps_exact_weights_over_many_cycles(spark):
    weights = {0: 19 ** 0.5, **dict.fromkeys(range(1, 20), 1.4), 20: 0.01}  # the last is due less than once in a cycle
    sizes = {s: int(12_000 * w) + 1 for s, w in weights.items()}
    rows = spark.createDataFrame(list(sizes.items()), "source int, n int").selectExpr("source", "explode(sequence(1, n)) as doc_id")
    order = mixing.mix_sources(rows, weights, block_rows=4).select("mix_slot", "source").distinct().orderBy("mix_slot").toPandas()
    assert order.mix_slot.tolist() == list(range(sum(-(-n // 4) for n in sizes.values()))) and len(order) > 80 * mixing.CYCLE
    slots = np.arange(1, len(order) + 1)[:-100]  # near the end, sources run out
    for s, w in weights.items():
        served = np.cumsum(order.source.to_numpy() == s)[:-100]
        assert abs(served - slots * w / sum(weights.values())).max() < 1


def test_mixing_keeps_all_rows(spark):
    rows = [(k % 700, "t", ["a", "a", "a", "b", None][k % 5]) for k in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "0 as mix_slot", "1 as place", "2 as S")
    got = mixing.mix_sources(docs, {"a": 0.2, "b": 0.6}, block_rows=10).collect()
    assert len(got) == 1400 and set(docs.columns) < set(got[0].asDict())
    blocks = {}
    for r in got:
        blocks.setdefault(r.mix_slot, []).append((r.source, r.mix_block))
    assert sorted(blocks) == list(range(140)) and all(len(b) == 10 and len(set(b)) == 1 for b in blocks.values())
    assert sum(blocks[t][0][0] == "b" for t in range(40)) > 20
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_vector_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + 0.5 * rng.normal(size=(1500, 16))).astype("float32")
    vectors[100:110] = vectors[50]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [1.0, None]), (5250, [1.0, 2.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_vectors.nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    recall = []
    for q in range(0, 1500, 50):
        score = (x @ x[q]).round(12)
        score[q] = -2
        recall.append(len(set(np.lexsort((np.arange(1500), -score))[:5]) & set(found[q])) / 5)
    assert len(found) == 30 and np.mean(recall) >= 0.9
    assert found[50] == [100, 101, 102, 103, 104]
    assert nearest_vectors.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(10, 60)] + [(3, 3), (8, 9), (9, 8)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in components.component_roots(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in [7, *range(10, 60)]}, 8: 8, 9: 8}


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*docs.columns, "mix_block", "mix_slot"]
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert len(kept) == result.count() and 0.6 * docs.count() < len(kept) < docs.count()
