"""Mixing sources to target weights by Pfair scheduling.

Each source's rows are dealt into blocks. With weight w, block i of a source is released at slot
(i-1)/w and due at slot i/w. Serving the released block with the earliest deadline in every slot keeps
each source within one block of its exact share at all times.

The order is scheduled in cycles, each by itself and in parallel. How many blocks a source has had when
a cycle starts follows from its exact share of all slots so far, so rounding never adds up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value
from tessera.llm.words import free_name
from tessera.session import workspace
from tessera.tables import read_table

ship_by_value(__name__)

BLOCK_ROWS = 16
#: Slots scheduled at once, at least. Cycles are longer if a source is due less than once in so many.
CYCLE = 1000
#: Rows numbered in one group, in expectation.
BUCKET_ROWS = 4096


def blocks_served(shares: list[int], slots: int, first: int | None = None) -> list[int]:
    """Blocks of each source in the first ``slots`` slots: its exact share, rounded by largest remainder.

    ``shares`` are whole numbers of any size. Source ``first`` is rounded up before all others.
    """
    exact = [divmod(w * slots, sum(shares)) for w in shares]
    served = [n for n, _ in exact]
    open_ = sorted((s for s, (_, rest) in enumerate(exact) if rest), key=lambda s: (s != first, -exact[s][1], s))
    for s in open_[:slots - sum(served)]:
        served[s] += 1
    return served


def pfair_slots(shares: list[int], start: int, before: list[int], after: list[int]) -> Iterator[tuple[int, int]]:
    """(source, block) in each slot from ``start`` on, until all have moved from ``before`` to ``after`` blocks."""
    total = sum(shares)
    waiting = [(before[s] * total // shares[s], s, before[s]) for s in range(len(shares)) if before[s] < after[s]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    for slot in range(start, start + sum(after) - sum(before)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * total // shares[s]), s, i))
        _, s, i = heapq.heappop(ready)
        yield s, i
        if i + 1 < after[s]:
            heapq.heappush(waiting, ((i + 1) * total // shares[s], s, i + 1))


def mixing_phases(blocks: list[int], weights: list[float]) -> list[tuple]:
    """(first slot, slots, blocks served before, shares, source that runs out, cycle length) of each phase.

    A phase ends when a source runs out; the sources left go on with their weights scaled up, so every
    block of every source is placed. Sources of weight 0 come last.
    """
    left, phases, at = list(blocks), [], 0
    while any(left):
        live = [s for s, n in enumerate(left) if n and weights[s] > 0]
        exact = {s: Fraction(weights[s]) for s in live} or {s: Fraction(1) for s, n in enumerate(left) if n}
        scale = max(w.denominator for w in exact.values())
        shares = [int(exact.get(s, 0) * scale) for s in range(len(left))]
        out = min(exact, key=lambda s: Fraction(left[s], shares[s]))
        slots = left[out] * sum(shares) // shares[out]
        cycle = max(CYCLE, -(-sum(shares) // min(shares[s] for s in exact)))
        phases.append((at, slots, [n - rest for n, rest in zip(blocks, left, strict=True)], shares, out, cycle))
        left = [n - m for n, m in zip(left, blocks_served(shares, slots, out), strict=True)]
        at += slots
    return phases


def _schedule(spark: SparkSession, phases: list[tuple]) -> DataFrame:
    """(number, block, slot) of every block of every source, by source number."""
    def schedule(batches):
        for batch in batches:
            for phase, cycle in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at, slots, done, shares, out, length = phases[phase]
                last = cycle == max(1, slots // length) - 1  # the last cycle takes what is left of the phase
                before = blocks_served(shares, cycle * length)
                after = blocks_served(shares, slots, out) if last else blocks_served(shares, (cycle + 1) * length)
                served = list(pfair_slots(shares, cycle * length, before, after))
                first = at + cycle * length
                yield pa.RecordBatch.from_pydict({
                    "number": pa.array([s for s, _ in served], pa.int32()), "block": pa.array([done[s] + i for s, i in served], pa.int64()),
                    "slot": pa.array(range(first, first + len(served)), pa.int64())})

    cycles = spark.createDataFrame([(k, max(1, p[1] // p[5])) for k, p in enumerate(phases)], "phase int, cycles long")
    return (cycles.select("phase", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cycles") - 1)).alias("cycle"))
            .repartition("phase", "cycle").mapInArrow(schedule, "number int, block long, slot long"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                block_rows: int = BLOCK_ROWS, flatten: float = 0.5) -> DataFrame:
    """``docs`` with mix_block (number within its source) and mix_slot (place in the mixed order).

    Sorting by mix_slot gives the mixed stream. ``weights`` are target shares by source; sources that
    it doesn't name, and all sources without it, get the power ``flatten`` of their row count, which
    lifts small sources. A null source is a source of its own. Rows are dealt to blocks in hashed order
    of all their columns, so blocks of equal size hold rows from all over a source; the last block
    may be short. No row is dropped or repeated. Existing columns of the new names are replaced.
    """
    workspace(docs.sparkSession)
    docs = docs.drop("mix_block", "mix_slot")
    names = [free_name(docs, n) for n in ("hash", "bucket", "buckets", "before", "place", "slots", "source_number", "of_source", "of_bucket")]
    hashed, bucket, buckets, before, place, slots, number, key, part = names
    sizes = {r[0]: r["count"] for r in docs.groupBy(source).count().collect()}  # one row per source
    if not sizes:
        return docs.select("*", F.lit(None).cast("long").alias("mix_block"), F.lit(None).cast("long").alias("mix_slot"))
    sizes = dict(sorted(sizes.items(), key=lambda x: repr(x[0])))
    share = {s: n ** flatten for s, n in sizes.items()}
    total = sum(share.values())
    share = [float((weights or {}).get(s, x / total)) for s, x in share.items()]
    spark = docs.sparkSession
    kind = docs.schema[source].dataType.simpleString()
    deals = spark.createDataFrame([(s, k, -(-n // BUCKET_ROWS)) for k, (s, n) in enumerate(sizes.items())],
                                  f"`{key}` {kind}, `{number}` int, `{buckets}` long")
    # Rows are numbered in buckets of bounded size, so that a large source is spread over many tasks.
    dealt = (docs.withColumn(hashed, F.xxhash64(*[F.col(c) for c in docs.columns if not _is_map(docs, c)]))
             .join(F.broadcast(deals), docs[source].eqNullSafe(F.col(key))).drop(key)
             .withColumn(bucket, F.pmod(F.xxhash64(F.col(hashed)), F.col(buckets))))
    counts = dealt.groupBy(F.col(number).alias(key), F.col(bucket).alias(part)).count()
    offsets = counts.select(key, part, "count", (F.sum("count").over(
        Window.partitionBy(key).orderBy(part)) - F.col("count")).alias(before))
    # Each bucket gets the slots of its own blocks, so the rows themselves aren't moved for them.
    first, last = F.floor(F.col(before) / block_rows), F.floor((F.col(before) + F.col("count") - 1) / block_rows)
    schedule = _schedule(spark, mixing_phases([-(-n // block_rows) for n in sizes.values()], share))
    placed = (offsets.select(key, part, before, F.explode(F.sequence(first, last)).alias("of_block"))
              .join(schedule, (F.col(key) == F.col("number")) & (F.col("of_block") == F.col("block")))
              .groupBy(key, part, before).agg(F.array_sort(F.collect_list(F.struct("block", "slot"))).alias(slots)))
    row = F.row_number().over(Window.partitionBy(number, bucket).orderBy(hashed)) - 1
    return (dealt.withColumn(place, row)
            .join(placed, (F.col(number) == F.col(key)) & (F.col(bucket) == F.col(part)))
            .withColumn("mix_block", F.floor((F.col(before) + F.col(place)) / block_rows))
            .withColumn("mix_slot", F.get(F.col(slots), (F.col("mix_block") - F.get(F.col(slots), F.lit(0))["block"]).cast("int"))["slot"])
            .drop(*names))


def _is_map(df: DataFrame, name: str) -> bool:
    return "map<" in df.schema[name].dataType.simpleString()


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's block and place when the sources are mixed to flattened weights."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
