"""Jobs over the decoded message table ``part_messages``: the gather and the
reports built on its per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.operators import gather, messages, missing
from partgather.sources.tables import read_messages

# Moment used by the as-of jobs: 2026-03-16 00:00 UTC, in epoch milliseconds.
AS_OF_MS = 1773619200000


def cogroup_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aggregate per key over all inputs: latest declared total, distinct
    part count and the ordered payload. The table already holds every input
    (tagged by ``source``), so it is passed as one input and read once."""
    return gather.cogroup_streams(read_messages(spark, data_dir)).select("key", "completed_at", "n_parts", "payload_json")


def assemble_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's ordered map of part number to latest arrival time."""
    return gather.assemble_payload(read_messages(spark, data_dir)).select("key", "n_parts", "parts", "payload_json")


def latest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's declared total as set by its most recent message."""
    return gather.latest_target(read_messages(spark, data_dir)).select("key", "completed_at", "last_seq")


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose distinct part count equals their latest declared total."""
    agg = gather.cogroup_streams(read_messages(spark, data_dir))
    return gather.filter_completed(agg).select("key", "completed_at", "payload_json")


def key_completion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key classified as complete, short of its total, or over it."""
    agg = gather.aggregates_from_parts(gather.part_states(read_messages(spark, data_dir)))
    return gather.completion_status(agg)


def key_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and parts per completion status, for a health dashboard."""
    return gather.status_counts(key_completion_status(spark, data_dir))


def missing_parts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every key, the part numbers within its declared total not yet seen."""
    return missing.missing_parts(read_messages(spark, data_dir))


def repeated_parts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with parts delivered by more than one message."""
    return gather.repeated_parts(read_messages(spark, data_dir))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's group over all inputs: messages, inputs, first and last seq."""
    return messages.group_by_key(read_messages(spark, data_dir))


def source_mix_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each key's messages spread over the inputs."""
    return messages.source_mix(read_messages(spark, data_dir))


def tap_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts per input: distinct messages and keys. The messages pass
    through unchanged; their row counts per input are gathered as job metrics
    while the counts are written to an audit table, which is returned."""
    import logging

    from partgather.session import scratch_path

    tapped, metrics = messages.tap_inputs(read_messages(spark, data_dir))
    audit = scratch_path(spark, "tap-inputs")
    messages.input_counts(tapped).write.parquet(audit)
    logging.getLogger(__name__).info("rows per input: %s", metrics.get)
    return spark.read.parquet(audit)


def aggregates_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Every key's aggregate as it stood at ``as_of_ms``: only messages that had
    arrived by then count, folded in seq order."""
    msgs = read_messages(spark, data_dir).where(F.col("arrival_ms") <= F.lit(as_of_ms))
    return gather.cogroup_streams(msgs).select("key", "completed_at", "n_parts", "payload_json")


def completed_keys_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Keys that were complete at ``as_of_ms``, with their aggregate then."""
    agg = aggregates_as_of(spark, data_dir, as_of_ms)
    return gather.filter_completed(agg).select("key", "completed_at", "payload_json")
