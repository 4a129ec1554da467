"""Part numbers within a key's declared total that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.operators.gather import part_states
from partgather.operators.ranges import explode_range


def missing_parts(messages: DataFrame) -> DataFrame:
    """One row per key and part number ``i`` in ``1..N`` that no message of the
    key carried, where N is the key's latest declared total. Keys with N <= 0
    give none; arrived numbers outside ``1..N`` are ignored.

    Returns ``key, message_index``.
    """
    parts = part_states(messages)
    totals = parts.groupBy("key").agg(F.max_by("last_total", "last_seq").alias("completed_at"))
    expected = explode_range(totals, "completed_at", "message_index").select("key", "message_index")
    arrived = parts.select("key", "message_index")
    return expected.join(arrived, ["key", "message_index"], "left_anti")


BLOCK = 1 << 16


def missing_ranges(parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Numbers in ``1..total`` that a key has no part of, as ranges: ``key, total, first, last``.

    ``parts`` has ``key, message_index`` and ``totals`` one row per key with ``key, total``. Ranges are the
    gaps between the sorted part numbers. They are found, and end, within blocks of numbers, so that
    a key with many parts or a huge total is spread over many tasks."""
    last_block = F.floor((F.col("total") - 1) / BLOCK).cast("int")
    blocks = totals.where("total >= 1").select("key", "total", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))
    present = parts.where("message_index >= 1").groupBy("key", F.floor((F.col("message_index") - 1) / BLOCK).cast("int").alias("block"))
    present = present.agg(F.sort_array(F.collect_set("message_index")).alias("present"))
    start = F.col("block") * BLOCK
    end = F.when(F.col("block") == last_block, F.col("total")).otherwise(start + BLOCK)
    inside = F.filter(F.coalesce("present", F.array().cast("array<int>")), lambda i: i <= end)
    before, after = F.concat(F.array(start), inside), F.concat(inside, F.array(end + 1))
    gaps = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    found = blocks.join(present, ["key", "block"], "left").select("key", "total", F.inline(F.filter(gaps, lambda g: g["first"] <= g["last"])))
    return found.select("key", F.col("total").cast("int"), F.col("first").cast("int"), F.col("last").cast("int"))


def repairable_gaps(receipts: DataFrame, good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Missing ranges of the requested keys, up to their largest total, and the keys that no resending
    can complete, since a part outside ``1..total`` has arrived: ``key, total``."""
    totals = receipts.where("to_complete_at >= 1").groupBy("key").agg(F.max("to_complete_at").alias("total"))
    parts = good.groupBy("key", "message_index").agg(F.count(F.lit(1)).alias("n"))
    outside = parts.join(totals, "key").where("message_index < 1 OR message_index > total").select("key", "total").distinct()
    ranges = missing_ranges(parts, totals.join(outside.select("key"), "key", "left_anti"))
    return ranges, outside
