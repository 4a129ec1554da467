"""Bounded-memory summaries of the input records.

* Distinct keys per topic: HyperLogLog++ (``approx_count_distinct``), one
  small register array per topic and task, merged map-side.
* Distinct parts per key: copies of a part collapse map-side and are spread by
  (key, part), so a key with millions of parts never lies in one task and no
  list of parts is held. The count is exact.
* Heavy keys: counts per key are combined map-side; only keys above a
  threshold between the two required bounds are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys_per_topic(good: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``topic, approx_keys, n_records`` (HyperLogLog++ with relative error ``rsd``)."""
    return good.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys"),
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
    )


def distinct_parts_per_key(good: DataFrame) -> DataFrame:
    """``key, approx_parts``: distinct part numbers per key."""
    return good.groupBy("key").agg(F.count_distinct("message_index").alias("approx_parts"))


def heavy_keys(good: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Keys holding at least ``report_share`` of all records: ``key, est_records``.

    The default lies between the share every heavy key must reach (1%) and the
    share below which no key may be reported (0.5%).
    """
    counts = good.groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("est_records"))
    # The total is summed from the counts, whose shuffle the subquery reuses.
    total = counts.select(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= total * F.lit(report_share))
