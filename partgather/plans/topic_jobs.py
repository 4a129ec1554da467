"""Jobs over raw input records (``topic_records``), the topic catalogue and
the stored state backup (``store_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.operators import decode, gather, ingest, store
from partgather.session import scratch_path
from partgather.sources.sinks import append_to_log, append_versions, compact_log, read_compacted, read_latest
from partgather.sources.tables import read_input_topics, read_store_records, read_table, read_topic_records


def read_keyed_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the catalogue's input topics, tagged with input number
    and arrival time; nothing is parsed."""
    return decode.read_keyed_streams(read_topic_records(spark, data_dir), read_input_topics(spark, data_dir))


def decode_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record's decoded key and message, or why it was rejected."""
    return decode.decode_message_records(read_topic_records(spark, data_dir))


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per input topic and decode outcome."""
    return decode.outcome_counts(read_topic_records(spark, data_dir))


def skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records, writing rejected ones to a quarantine table while good
    ones become messages; returns the quarantine read back."""
    table = scratch_path(spark, "records")
    ingest.ingest_records(read_topic_records(spark, data_dir), table)
    return ingest.read_quarantine(spark, table)


def ingest_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue's input topics with a fixed schema, decode, store good
    messages and quarantine bad ones; returns the stored good messages."""
    table = scratch_path(spark, "records")
    records = decode.read_keyed_streams(read_topic_records(spark, data_dir), read_input_topics(spark, data_dir))
    ingest.ingest_records(records.drop("arrival_ms"), table)
    return ingest.read_good(spark, table).select(
        "topic", "partition", "offset", "key", "source", "arrival_ms", "message_index", "to_complete_at"
    )


def good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good decoded records as messages, with the record order as ``seq``."""
    return decode.good_messages(decode.decode_records(read_topic_records(spark, data_dir)))


def _gather_tables(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Ingest the raw records, then fold the good ones into the aggregates
    table (a per-key version log). Returns the work folder and the table."""
    work = scratch_path(spark, "gather")
    ingest.ingest_records(read_topic_records(spark, data_dir), f"{work}/records")
    good = ingest.read_good(spark, f"{work}/records")
    agg = gather.aggregates_from_parts(gather.part_states(good, count_messages="rows"))
    table = agg.select(
        "key",
        "version",
        "completed_at",
        "n_parts",
        "payload_json",
        gather.is_complete().alias("is_complete"),
    )
    append_versions(table, f"{work}/aggregates")
    return work, read_latest(spark, f"{work}/aggregates")


def gather_aggregates_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw records: quarantine the bad ones and build and store the
    aggregate of every key, complete or not."""
    _, aggregates = _gather_tables(spark, data_dir)
    return aggregates.select("key", "completed_at", "n_parts", "payload_json", "is_complete")


def gather_completed_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw records: store the aggregates and the completed table, and
    report the keys that have received all their parts."""
    work, aggregates = _gather_tables(spark, data_dir)
    completed = aggregates.where("is_complete").select("key", "version", "completed_at", "payload_json")
    append_versions(completed, f"{work}/completed")
    return read_latest(spark, f"{work}/completed").select("key", "completed_at", "payload_json")


def top_keys_by_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most good records, with their share of all good
    records. Ties go to the key that sorts first (byte order)."""
    good = good_records(spark, data_dir)
    counts = good.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"))
    # The total comes from the per-key counts, so the records are decoded once
    # (the counts' shuffle is reused by the subquery).
    total = counts.select(F.sum("n_records")).scalar()
    top = counts.orderBy(F.col("n_records").desc(), F.col("key").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "key",
        "n_records",
        (F.col("n_records") / total).cast("double").alias("share"),
    )
    return ranked


def _rank_window():
    from pyspark.sql import Window

    # Applied to the k rows left after the limit only.
    return Window.orderBy(F.col("n_records").desc(), F.col("key").asc())


def decode_stored_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backup records of both state tables decoded into aggregates, deletes and rejects."""
    return store.decode_stored_aggregates(read_store_records(spark, data_dir)).select(
        "topic", "partition", "offset", "key", "is_delete", "rejected", "completed_at", "n_parts", "payload_json"
    )


def latest_store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of both state tables restored from their backups."""
    decoded = store.decode_stored_aggregates(read_store_records(spark, data_dir))
    return store.latest_store_state(decoded).select("topic", "key", "completed_at", "n_parts", "payload_json")


def restore_and_resume_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the gatherer from its state backup and fold the records that
    arrived after each key's snapshot; stores and returns the updated table."""
    decoded = store.decode_stored_aggregates(read_store_records(spark, data_dir))
    snapshot = store.latest_store_state(decoded).where(F.col("topic") == store.AGGREGATE_STORE)
    work = scratch_path(spark, "restore")
    # The backup is read and fixed in place before any record is folded.
    snapshot.write.parquet(f"{work}/snapshot")
    snapshot = spark.read.parquet(f"{work}/snapshot")
    resumed = store.resume_from_snapshot(snapshot, good_records(spark, data_dir))
    resumed.write.parquet(f"{work}/aggregates")
    return spark.read.parquet(f"{work}/aggregates")


def compact_aggregates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backup of the aggregates table as a log of versions, replace it by the latest
    version of each key, and return the keys that are left."""
    log = scratch_path(spark, "aggregates-log")
    for recent, name in enumerate(("store_records", "recent_store_records")):
        append_to_log(store.aggregate_versions(read_table(spark, data_dir, name), recent), log)
    compact_log(spark, log, "key", "place")
    latest = read_compacted(spark, log).where(~F.col("is_delete"))
    return latest.select("key", F.col("place.offset").alias("version"), "completed_at", "n_parts", "payload_json")


def parts_lost_on_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts that a gatherer restarted from its state backup would lose, checked against the input topics."""
    backups = [read_table(spark, data_dir, name) for name in ("store_records", "recent_store_records")]
    return store.parts_lost_on_restore(store.latest_snapshots(backups), good_records(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input records, then decode the quarantined ones anew and merge those that are
    good now; returns all stored messages."""
    work, topics = scratch_path(spark, "replay"), read_input_topics(spark, data_dir)
    records, quarantined = (
        decode.read_keyed_streams(read_table(spark, data_dir, name), topics).drop("arrival_ms")
        for name in ("topic_records", "quarantined_records")
    )
    ingest.ingest_records(records, work)
    ingest.replay_quarantine(quarantined, work, f"{work}/quarantine")
    return ingest.read_good(spark, work).select(
        "topic", "partition", "offset", "key", "source", "arrival_ms", "message_index", "to_complete_at", "replayed"
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input records whose create time lags over an hour behind records
    appended before them to the same topic partition."""
    from partgather.operators import late

    return late.late_records(read_topic_records(spark, data_dir))
