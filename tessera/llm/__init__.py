"""Operators for preparing language-model training data: filtering, deduplication, decontamination,
scanning, extraction, scoring, search and mixing, all as Spark jobs over document tables."""
