"""Loading raw input records into a decoded records table.

One pass decodes every record and writes good messages and rejected records
into one table partitioned by ``outcome``: the ``good`` partition is the
messages table, the ``rejected_*`` partitions are the quarantine. Dropped
records are only counted. Counts of every outcome are gathered with
``observe`` during the same pass, so the job reads its input once.

Records that a corrected decoder accepts join the messages table later, in the
partition ``replayed`` (:func:`replay_quarantine`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from partgather.operators.decode import GOOD, OUTCOMES, REJECTED, decode_records, record_order, with_outcome
from partgather.sources.sinks import append_new

log = logging.getLogger(__name__)

RECORD_IDENTITY = ["topic", "partition", "offset"]
REPLAYED = "replayed"


def _table_rows(decoded: DataFrame) -> DataFrame:
    """Decoded records in the columns of the records table; only rejected ones keep their bytes."""
    rejected = F.col("outcome").isin(*REJECTED)
    return decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("source").cast("int").alias("source"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        "timestamp",
        F.col("decoded_key").alias("key"),
        "message_index",
        "to_complete_at",
        F.when(rejected, F.col("key")).alias("raw_key"),
        F.when(rejected, F.col("value")).alias("raw_value"),
        "error",
        "outcome",
    )


def ingest_records(records: DataFrame, table_dir: str) -> dict:
    """Decode ``records`` and append them to ``table_dir`` (rerun-safe: records
    already stored are skipped). Returns the number of records per outcome."""
    decoded = decode_records(records)
    obs = Observation("ingest_outcomes")
    decoded = decoded.observe(
        obs, *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    )
    append_new(_table_rows(with_outcome(decoded, (GOOD,) + REJECTED)), f"{table_dir}/records", RECORD_IDENTITY, partition_by=["outcome"])
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("ingested records: %s", counts)
    # One small row per run: the outcome counts, kept beside the table.
    spark = records.sparkSession
    report = spark.createDataFrame([counts]).withColumn("loaded_at", F.current_timestamp())
    report.write.mode("append").parquet(f"{table_dir}/load_reports")
    return counts


def read_good(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good messages of an ingested table, replayed ones included, with the fold order
    ``seq``; ``replayed`` tells which a replay added."""
    recs = spark.read.parquet(f"{table_dir}/records").where(F.col("outcome").isin(GOOD, REPLAYED))
    return recs.select(
        "topic",
        "partition",
        "offset",
        "key",
        "source",
        "arrival_ms",
        "message_index",
        "to_complete_at",
        "timestamp",
        record_order().alias("seq"),
        (F.col("outcome") == REPLAYED).alias("replayed"),
    )


def replay_quarantine(quarantined: DataFrame, table_dir: str, still_rejected: str) -> None:
    """Decode quarantined records anew. Those that are good now join the messages table,
    unless their position is stored there already; those still rejected are written to
    ``still_rejected`` with all their columns, and the rest leaves the quarantine. Replaying
    either the old or the new quarantine again changes nothing."""
    decoded = decode_records(quarantined.dropDuplicates(RECORD_IDENTITY))
    stored = read_good(quarantined.sparkSession, table_dir).select(*RECORD_IDENTITY)
    fresh = _table_rows(with_outcome(decoded, (GOOD,))).join(stored, RECORD_IDENTITY, "left_anti")
    fresh = fresh.withColumn("outcome", F.lit(REPLAYED))
    fresh.write.mode("append").partitionBy("outcome").parquet(f"{table_dir}/records")
    with_outcome(decoded, REJECTED).select(*quarantined.columns).write.parquet(still_rejected)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rejected records of an ingested table, raw bytes and error."""
    recs = spark.read.parquet(f"{table_dir}/records").where(F.col("outcome").isin(*REJECTED))
    return recs.select("topic", "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "error")
