"""Jobs that replay the gather message by message over ``part_messages``:
running state, the completion changelog and its reports, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.functions.keys import hour_start
from partgather.operators import history, retention, running, state_size
from partgather.session import scratch_path
from partgather.sources.tables import read_messages


def running_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's part count and declared total after every message it folds."""
    return running.running_aggregates(read_messages(spark, data_dir))


def completion_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upsert and delete of the completed-keys table, with the payload
    as of each upsert."""
    return running.completion_changelog(read_messages(spark, data_dir)).drop("arrival_ms")


def completion_latency_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each key's first message to the message that first completed it."""
    return running.completion_latency(read_messages(spark, data_dir))


def changelog_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-table changes per UTC hour of arrival and kind."""
    changes = running.completion_changelog(read_messages(spark, data_dir), with_payload=False)
    hourly = changes.withColumn("hour", hour_start(F.col("arrival_ms")))
    per_key = hourly.groupBy("hour", "op", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("hour", "op").agg(
        F.sum("n").cast("bigint").alias("n_changes"), F.count(F.lit(1)).cast("bigint").alias("n_keys")
    )


def tap_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change to the completed table written to an audit table, then
    counted by kind."""
    from partgather.session import scratch_path

    audit = scratch_path(spark, "tap-output")
    changes = running.completion_changelog(read_messages(spark, data_dir), with_payload=False)
    changes.drop("payload_json").write.parquet(audit)
    return running.change_counts(spark.read.parquet(audit))


def approx_completion_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of completion latency across keys, from
    one pass of Spark's quantile sketch (rank error at most 1/10000)."""
    lat = running.completion_latency(read_messages(spark, data_dir))
    qs = [0.5, 0.9, 0.99]
    agg = lat.agg(
        F.percentile_approx("latency_ms", qs, 10000).alias("v"), F.count(F.lit(1)).alias("n_keys")
    )
    return agg.select(
        F.posexplode("v").alias("i", "latency_ms"), "n_keys"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).cast("double").alias("q"),
        F.col("latency_ms").cast("bigint").alias("latency_ms"),
        F.col("n_keys").cast("bigint").alias("n_keys"),
    )


def key_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's history cut into generations by idle gaps over three days."""
    return retention.key_generations(read_messages(spark, data_dir))


def expire_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live key aggregates when state expires after three idle days."""
    return retention.expire_state(read_messages(spark, data_dir))


def idle_keys_past_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys idle for more than three days before the latest arrival."""
    return retention.idle_keys(read_messages(spark, data_dir))


def state_size_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and parts that the gatherer's state holds hour by hour, with three days' retention and without."""
    return state_size.state_size_by_hour(read_messages(spark, data_dir))


def key_completion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each key was complete: from the upsert that made it
    complete to the delete that ended it (open if it is still complete)."""
    changes = running.completion_changelog(read_messages(spark, data_dir), with_payload=False)
    return running.completion_intervals(changes)


def restore_undone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every aggregate and rebuild from it the last complete one of keys that a later
    message undid."""
    path = scratch_path(spark, "aggregate-history")
    steps = history.message_history(read_messages(spark, data_dir))
    steps.write.parquet(path)
    stored = spark.read.schema(steps.schema).parquet(path)
    undone = history.undone_keys(stored)
    rebuilt = history.aggregates_at(stored, undone.select("key", "version"))
    return rebuilt.join(undone.drop("version"), "key").select("key", "version", "completed_at", "payload_json", "undone_seq", "undone_index")
