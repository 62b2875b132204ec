"""Mixing sources to target weights by fair scheduling.

Every source's texts form blocks of equal length. Block ``j`` of a source with
weight ``w`` may be placed from slot ``j / w`` and must be placed by slot
``(j + 1) / w``; among the blocks that may be placed, the one with the earliest
deadline is. At any point each source then has its weight's share to within one
block. Weights are whole parts of a frame of slots, after which the schedule
repeats, so one frame is scheduled and all blocks find their slots in it at once.

Every document is placed exactly once. Where a source has run out, its slots
stay empty and the others keep their proportions.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.operators.joins import BROADCAST_MAX_ROWS, broadcast_if

#: Slots of a frame, for up to a quarter as many sources: weights are rounded to multiples of one in so many.
FRAME = 1 << 12
#: Characters of a block.
BLOCK = 1 << 18
#: Rows that share a run of their source's order, about.
RUN_ROWS = 5000
#: Rows without a source form this one.
NO_SOURCE = ""


def frame_shares(weights: Mapping[str, float], frame: int = FRAME) -> dict[str, int]:
    """Whole slots for each source in proportion to the weights, at least one each.

    Together they make a frame, which has ``frame`` slots and grows with the sources from a quarter as many on.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive, for one source at least")
    while frame < 4 * len(weights):
        frame *= 2
    total, spare = sum(weights.values()), frame - len(weights)
    exact = {source: spare * weight / total for source, weight in weights.items()}
    shares = {source: 1 + math.floor(value) for source, value in exact.items()}
    for source in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))[: frame - sum(shares.values())]:
        shares[source] += 1
    return shares


def schedule(shares: Mapping[str, int]) -> list[tuple[str, int]]:
    """For each slot of a frame the source that has it and the number of its block, by earliest deadline."""
    frame = sum(shares.values())
    waiting = [(0, source, 0) for source in shares]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(frame):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * frame // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        out.append((source, block))
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * frame // shares[source], source, block + 1))
    return out


def natural_weights(docs: DataFrame, temperature: float = 0.5) -> dict[str, float]:
    """Each source's characters to the power ``temperature``: 1 keeps the proportions, 0 makes all sources equal.

    Collects one row for each source.
    """
    sizes = docs.groupBy(_source().alias("source")).agg(F.sum(_length()).alias("size")).collect()
    return {row["source"]: float(max(row["size"], 1)) ** temperature for row in sizes}


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(NO_SOURCE))


def _length() -> Column:
    return F.coalesce(F.char_length("text"), F.lit(0)).cast("long") + 1


def place(docs: DataFrame, weights: Mapping[str, float], block: int = BLOCK) -> DataFrame:
    """Adds ``mix_slot``, each document's slot, and ``mix_offset``, its place among those of its source and block.

    Within a source the order is that of a hash of id and text. A document belongs
    to the block in which it begins; an empty text is as long as one character.
    Sources without a weight raise an error when the result is computed. Columns
    of ``docs`` with these two names are replaced.
    """
    placed = _placed(docs, weights, block).drop("mix_slot", "mix_offset")
    return placed.withColumnsRenamed({"_slot": "mix_slot", "_offset": "mix_offset"})


def mix(docs: DataFrame, weights: Mapping[str, float], block: int = BLOCK) -> DataFrame:
    """The same rows and columns in mixed order: each output file holds consecutive slots of the schedule."""
    placed = _placed(docs, weights, block)
    return placed.repartitionByRange("_slot", "_offset").sortWithinPartitions("_slot", "_offset").select(*docs.columns)


def _placed(docs: DataFrame, weights: Mapping[str, float], block: int) -> DataFrame:
    spark: SparkSession = docs.sparkSession
    shares = frame_shares(weights)
    slots = [(source, number, slot, shares[source]) for slot, (source, number) in enumerate(schedule(shares))]
    frame = spark.createDataFrame(slots, "_source string, _number long, _inner long, _share long")
    few = len(slots) <= BROADCAST_MAX_ROWS
    keyed = docs.withColumns({"_source": _source(), "_length": _length(), "_hash": F.xxhash64("doc_id", "text")})
    # Each source's order is cut into runs by ranges of the hash, so no source has to be sorted in one task.
    light = docs.select(_source().alias("_source"), _length().alias("_length"), F.xxhash64("doc_id", "text").alias("_hash"))
    runs = max(1, docs.select(F.lit(1)).count() // RUN_ROWS)
    run = F.floor((F.shiftright("_hash", 32) + (1 << 31)) * runs / (1 << 32)).cast("long")
    sizes = light.groupBy("_source", run.alias("_run")).agg(F.sum("_length").alias("_size"))
    before = sizes.withColumn("_before", F.sum("_size").over(Window.partitionBy("_source").orderBy("_run")) - F.col("_size")).drop("_size")
    inner = Window.partitionBy("_source", "_run").orderBy("_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = keyed.withColumn("_run", run).join(before, ["_source", "_run"]).withColumn("_start", F.col("_before") + F.sum("_length").over(inner) - F.col("_length"))
    numbered = placed.withColumn("_block", F.floor(F.col("_start") / block)).join(
        broadcast_if(frame.select("_source", "_share").distinct(), few), "_source", "left"
    )
    share = F.coalesce("_share", F.raise_error(F.concat(F.lit("no weight for source "), "_source")).cast("long"))
    numbered = numbered.withColumn("_share", share).withColumn("_number", F.col("_block") % F.col("_share"))
    found = numbered.join(broadcast_if(frame.drop("_share"), few), ["_source", "_number"])
    slot = F.floor(F.col("_block") / F.col("_share")) * len(slots) + F.col("_inner")
    return found.select(*docs.columns, slot.alias("_slot"), (F.col("_start") % block).alias("_offset"))
