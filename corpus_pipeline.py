"""From raw documents to a mixed training stream, one operator per stage.

Each stage takes the documents that the one before it kept and writes its own to the shared work
folder, so a failed stage restarts from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontaminate, mixing, secret_scan, simhash, toxicity
from tessera.sources.landing import land_copy
from tessera.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_folds(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their place in the mixed stream."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table, landing each stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = land_copy(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
