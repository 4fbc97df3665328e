"""Toxicity scores by weak supervision.

Lexicon voters (whole words) and pattern voters (word beginnings) are mined from labelled texts. A
generative label model estimates how often each voter fires on toxic and on clean texts, discounts
voters that fire together, and gives every training text a posterior label. A linear classifier
trained on those posteriors scores whole texts from a few counts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.llm.words import free_name, in_fold
from tessera.tables import read_table

ship_by_value(__name__)

WORD = re.compile(r"\w+")
PREFIXES = range(3, 9)
#: Labelled texts used for training at most (in expectation); scoring always covers all rows.
TRAINING_ROWS = 12_000
#: Voters kept at most, the most frequent first.
MAX_VOTERS = 1_000


def signals(text: str | None) -> Counter:
    """Occurrences of each word (``word``) and of each word beginning (``beg*``) in a text."""
    found: Counter = Counter()
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        found[word] += n
        for k in PREFIXES:
            if len(word) < k:
                break
            found[word[:k] + "*"] += n
    return found


def _count_signals(batches):
    """Texts with each signal, toxic and clean, summed per batch."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update(signals(text).keys())
        names = list(toxic)  # a signal never seen in a toxic text can't become a voter
        yield pa.RecordBatch.from_pydict({
            "signal": pa.array(names, pa.string()), "toxic": pa.array([toxic[s] for s in names], pa.int64()),
            "clean": pa.array([clean[s] for s in names], pa.int64())})


@dataclass
class ToxicityModel:
    """Voters with their log-odds, and the weights of the linear classifier."""

    odds: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0, 0, 0, 0]))

    def votes(self, text: str | None) -> tuple[dict[str, int], int]:
        """The voters that fire on a text with their occurrences, and the number of words."""
        words = WORD.findall((text or "").lower())
        fired: dict[str, int] = {}
        for word, n in Counter(words).items():
            for signal in (word, *(word[:k] + "*" for k in PREFIXES if k <= len(word))):
                if signal in self.odds:
                    fired[signal] = fired.get(signal, 0) + n
        return fired, len(words)

    def features(self, fired: dict[str, int], words: int) -> list[float]:
        total = sum(fired.values())
        return [1.0, max((self.odds[s] for s in fired), default=0.0) / 4, np.log1p(total), np.log1p(len(fired)),
                min(100.0 * total / max(words, 20), 5.0)]

    def score(self, text: str | None) -> float:
        x = float(np.dot(self.weights, self.features(*self.votes(text))))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def least_texts(toxic: int) -> float:
    """Toxic texts that must hold a signal before it may vote."""
    return max(3, 0.015 * toxic)


def choose_voters(counts: pd.DataFrame, toxic: int, clean: int) -> list[str]:
    """Signals far likelier in toxic than in clean texts, without near-repeats of one another.

    Of a beginning and a longer one found in nearly as many toxic texts, the longer stays; otherwise
    the shorter speaks for all its continuations.
    """
    seen = {s: t for s, t, c in counts.itertuples(index=False)
            if t >= least_texts(toxic) and t / toxic >= 20 * (c + 0.5) / max(clean, 1)}

    def beginnings(signal: str) -> list[str]:
        """The shorter beginnings that also cover a signal."""
        stem, whole = signal.rstrip("*"), not signal.endswith("*")
        return [stem[:k] + "*" for k in PREFIXES if k < len(stem) + whole and stem[:k] + "*" in seen]

    longest: dict[str, int] = {}
    for signal, texts in seen.items():
        for short in beginnings(signal):
            longest[short] = max(longest.get(short, 0), texts)
    kept = {s for s, t in seen.items() if longest.get(s, 0) < 0.8 * t}
    chosen = [s for s in kept if not kept.intersection(beginnings(s))]
    return sorted(chosen, key=lambda s: (-seen[s], s))[:MAX_VOTERS]


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.98, rounds: int = 10):
    """Posterior labels and voter log-odds from a two-class generative model fitted by EM.

    ``votes`` is texts x voters (0/1). The given ``labels`` count as one more voter that is right
    with probability ``trust``. A silent voter abstains, so it is no evidence for either class: insults
    of one language say nothing about texts in another. A voter that correlates with others inside a class counts as one
    over the effective number of voters in its group, so repeats of one signal aren't added up.
    """
    said = np.log(trust / (1 - trust)) * np.where(labels == 1, 1.0, -1.0)
    post = np.where(labels == 1, trust, 1 - trust)
    odds = np.zeros(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = post.sum(), (1 - post).sum()
        fires = (votes.T @ post + 0.5) / (toxic + 1)
        false = (votes.T @ (1 - post) + 0.5) / (clean + 1)
        centred = (votes - np.outer(post, fires) - np.outer(1 - post, false)).astype(np.float32)
        spread = np.sqrt((centred ** 2).mean(0)) + 1e-6
        together = np.clip((centred.T @ centred) / len(votes) / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, np.where(together > 0.5, together, 0).sum(1))
        odds = np.log(fires / false)
        logit = said + np.log(toxic / max(clean, 1e-9)) + votes @ (share * odds)
        post = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return post, odds


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + (ridge + 1e-6) * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    About ``rows`` labelled documents, picked by a hash of doc_id, take part; this bounds what is
    broadcast and collected. Null labels and texts don't take part. Without labels of both kinds,
    the model scores every text as clean.
    """
    marks = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, rows / max(1, marks.count()))
    picked = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    sample = sample.repartition(max(2, sample.sparkSession.sparkContext.defaultParallelism)).checkpoint()
    sizes = {bool(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return ToxicityModel()
    counts = (sample.mapInArrow(_count_signals, "signal string, toxic long, clean long").groupBy("signal")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= least_texts(toxic))
                     & (F.col("toxic") / toxic >= 20 * (F.col("clean") + 0.5) / clean)))
    voters = choose_voters(counts.toPandas(), toxic, clean)
    model = ToxicityModel(dict.fromkeys(voters, 0.0))

    def vote(batches, model=model):
        for batch in batches:
            fired = [model.votes(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": pa.array(batch.column("toxic").to_pylist(), pa.int32()),
                "names": pa.array([list(f) for f, _ in fired], pa.list_(pa.string())),
                "times": pa.array([list(f.values()) for f, _ in fired], pa.list_(pa.int64())),
                "words": pa.array([n for _, n in fired], pa.int64())})

    seen = sample.mapInArrow(vote, "toxic int, names array<string>, times array<long>, words long").collect()
    place = {s: k for k, s in enumerate(voters)}
    votes = np.zeros((len(seen), len(voters)), np.float32)
    for i, r in enumerate(seen):
        votes[i, [place[s] for s in r.names]] = 1
    post, odds = label_model(votes, np.array([r.toxic for r in seen]))
    model.odds = {s: float(o) for s, o in zip(voters, odds, strict=True)}
    x = np.array([model.features(dict(zip(r.names, r.times, strict=True)), r.words) for r in seen])
    model.weights = fit_linear(x, post)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score between 0 and 1 of each whole text; null and empty texts score like one without votes."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return score.asNondeterministic()(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """Rows of ``docs`` whose text scores below ``limit``, with their columns unchanged."""
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, toxicity_score(F.col("text"), model)).where(F.col(name) < limit).drop(name)


def fit_on_folds(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labels outside the held-out fold (crc32 of doc_id modulo 3 is 1)."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(F.col("doc_id"), 3, 1))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, its 0/1 prediction, and whether its label was held out."""
    from tessera.session import workspace
    workspace(spark)
    model = fit_on_folds(spark, data_dir)
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
                    toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
