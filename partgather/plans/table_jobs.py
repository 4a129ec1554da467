"""Jobs that keep tables: the aggregates table, the completed table and the
merge of changes into a stored completed table; plus the sketch reports and
the general fold."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.operators import decode, fold, gather, lasting, running, sketches, store
from partgather.session import scratch_path
from partgather.sources.sinks import append_versions, read_latest, table_exists
from partgather.sources.tables import read_messages, read_store_records, read_topic_records


def update_aggregates_table(messages: DataFrame, path: str) -> None:
    """Bring the aggregates table at ``path`` up to date with ``messages`` (the
    whole input so far): keys whose message count grew get a new version."""
    agg = gather.aggregates_from_parts(gather.part_states(messages, count_messages="distinct"))
    append_versions(agg.select("key", "version", "completed_at", "n_parts", "payload_json"), path)


def update_completed_table(messages: DataFrame, path: str) -> None:
    """Bring the completed table at ``path`` up to date with ``messages`` (the whole
    input so far). Each key's current aggregate decides: complete keys get an upsert,
    stored keys that are no longer complete a delete, also when a message that arrived
    late but counts earlier has undone them."""
    agg = gather.aggregates_from_parts(gather.part_states(messages, count_messages="distinct"))
    complete = F.col("completed_at") == F.col("n_parts")
    columns = ["key", "version", "op", "completed_at", "payload_json"]
    changes = agg.where(complete).withColumn("op", F.lit("upsert")).select(columns)
    if table_exists(messages.sparkSession, path):
        stored = read_completed_table(messages.sparkSession, path).select("key")
        undone = agg.where(~F.coalesce(complete, F.lit(False))).join(stored, "key", "left_semi")
        undone = undone.withColumns({"op": F.lit("delete"), "payload_json": F.lit(None).cast("string")})
        changes = changes.union(undone.select(columns))
    append_versions(changes, path)


def read_completed_table(spark: SparkSession, path: str) -> DataFrame:
    """Keys whose latest logged change is an upsert."""
    latest = read_latest(spark, path)
    return latest.where(F.col("op") == "upsert").select("key", "version", "completed_at", "payload_json")


def materialize_aggregates(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Keep the table of every key's latest aggregate in the folder ``work``; returns it read back."""
    path = work or scratch_path(spark, "aggregates")
    update_aggregates_table(read_messages(spark, data_dir), path)
    return read_latest(spark, path).select("key", "version", "completed_at", "n_parts", "payload_json")


def materialize_completed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Keep the table of keys that are complete now in the folder ``work``, applying
    upserts and deletes from the changelog; returns it read back."""
    path = work or scratch_path(spark, "completed")
    update_completed_table(read_messages(spark, data_dir), path)
    return read_completed_table(spark, path)


def upsert_completed_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new completion changes into the stored completed table: upserts
    replace rows, deletes remove keys, other keys keep their stored row."""
    decoded = store.decode_stored_aggregates(read_store_records(spark, data_dir))
    target = store.latest_store_state(decoded).where(F.col("topic") == store.COMPLETED_STORE)
    changes = running.completion_changelog(read_messages(spark, data_dir))
    merged = store.merge_completed(target.select("key", "completed_at", "payload_json"), changes)
    path = scratch_path(spark, "completed-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.good_messages(decode.decode_records(read_topic_records(spark, data_dir)))


def approx_distinct_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per input topic, with exact record counts."""
    return sketches.distinct_keys_per_topic(_good(spark, data_dir))


def approx_parts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parts per key, without holding a list of them."""
    return sketches.distinct_parts_per_key(_good(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys carrying a large share of the input records."""
    return sketches.heavy_keys(_good(spark, data_dir))


def cogroup_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The general fold run with the gatherer's own step on every input and
    the completion predicate; chunks of a key are folded apart and merged."""
    msgs = read_messages(spark, data_dir)
    return fold.cogroup_fold(
        msgs, fold.standard_spec(), predicate=lambda df: F.col("completed_at") == F.col("n_parts"), input_col="source"
    )


def gather_in_daily_runs(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Gather the messages of each UTC day in a run of its own, earliest day first, and report what it changed.

    Runs continue from the tables that earlier ones left in the folder ``work`` and read the messages of
    their day only. Called again with the same folder, the job folds the days that have come since."""
    work = work or scratch_path(spark, "daily-runs")
    messages = read_messages(spark, data_dir).where(F.col("key").isNotNull())
    day = F.expr("date_from_unix_date(cast(floor(arrival_ms / 86400000D) AS int))")
    done = lasting.finished_runs(spark, work)
    for date in sorted(row["day"] for row in messages.select(day.alias("day")).distinct().collect()):
        if date.isoformat() not in done:
            start = (date - datetime.date(1970, 1, 1)).days * 86_400_000
            of_day = (F.col("arrival_ms") >= start) & (F.col("arrival_ms") < start + 86_400_000)
            lasting.fold_run(messages.where(of_day), work, date.isoformat())
    reports = lasting.read_reports(spark, work)
    return reports.select(F.to_date("run").alias("run_date"), "n_messages", "n_keys", "n_completed", "n_undone", "completed_total")
