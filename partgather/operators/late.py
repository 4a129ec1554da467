"""Records delivered late: their create time lags far behind records already
appended before them to the same topic partition (log order is the offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.operators.ordered import DEFAULT_ROWS_PER_CHUNK, keyed_scan, plan_chunks

ONE_HOUR_MS = 3_600_000


def late_records(records: DataFrame, lag_ms: int = ONE_HOUR_MS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``topic, partition, offset, timestamp, lag_ms_behind`` for every record
    whose timestamp is more than ``lag_ms`` before the largest timestamp among
    earlier offsets of its topic partition. The first record is never late.
    A partition is scanned in offset chunks, so one hot partition is spread."""
    rows = records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("_log"),
        F.unix_millis("timestamp").alias("_ms"),
    )
    chunker = plan_chunks(rows, F.col("offset"), rows_per_chunk)
    scanned = keyed_scan(chunker.assign(rows, F.col("offset")), "_log", ["offset"], chunker.n_chunks, maxes=("_ms",))
    behind = F.col("prior_max__ms") - F.col("_ms")
    return scanned.where(behind > F.lit(lag_ms)).select(
        "topic", "partition", "offset", "timestamp", behind.cast("bigint").alias("lag_ms_behind")
    )
