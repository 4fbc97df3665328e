"""Latest page per key kept by a stream of fetch files arriving out of order, with a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans.pages import latest_pages
from tessera.session import fresh_path
from tessera.streaming.latest_pages import compact_landed, read_landed, run_stream
from tessera.tables import read_table


def _write_parts(df, folder, parts):
    """Write ``df`` as one Parquet file per part into ``folder`` (newest fetches first)."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _as_rows(df):
    return sorted((r["topic"], r["page_key"], r["page_id"]) for r in df.collect())


def test_late_fetches_never_replace_newer_ones_and_restart_resumes(spark, odd_dir):
    pages = read_table(spark, odd_dir, "scraped_pages")
    want = _as_rows(latest_pages(pages))
    ranked = pages.withColumn("_k", F.percent_rank().over(Window.orderBy(F.col("fetched_at").desc(), "page_id")))
    cuts = [(0.0, 0.25), (0.25, 0.5), (0.5, 0.75), (0.75, 1.01)]
    parts = [(F.col("_k") >= lo) & (F.col("_k") < hi) for lo, hi in cuts]
    source = fresh_path(spark, "fetch_stream")
    base = fresh_path(spark, "latest_stream")
    landed, ckpt = f"{base}/table", f"{base}/checkpoint"
    # The newest fetches arrive first; older copies of the same keys arrive in later batches.
    _write_parts(ranked.where(parts[0]).drop("_k"), f"{source}/a", [F.lit(True)])
    _write_parts(ranked.where(parts[1]).drop("_k"), f"{source}/b", [F.lit(True)])
    run_stream(spark, source, landed, ckpt, files_per_trigger=1, recursive=True)
    partial = _as_rows(read_landed(spark, landed))
    assert len(partial) <= len(want)
    assert _as_rows(compact_landed(spark, landed)) == partial
    _write_parts(ranked.where(parts[2]).drop("_k"), f"{source}/c", [F.lit(True)])
    _write_parts(ranked.where(parts[3]).drop("_k"), f"{source}/d", [F.lit(True)])
    run_stream(spark, source, landed, ckpt, files_per_trigger=1, recursive=True)
    assert _as_rows(read_landed(spark, landed)) == want
    assert _as_rows(compact_landed(spark, landed)) == want
    run_stream(spark, source, landed, ckpt, files_per_trigger=1, recursive=True)
    assert _as_rows(read_landed(spark, landed)) == want
