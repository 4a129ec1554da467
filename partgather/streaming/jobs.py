"""Standing jobs. Each ``run_*`` function starts a streaming query over a
source folder, and the job functions of ``(spark, data_dir)`` run one to
completion (``availableNow``) into fresh folders under the checkpoint root
and return the sink read back as a batch frame. A job that is given a ``work``
folder keeps its sinks and checkpoint there and, called again with the same
folder, resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from partgather.functions.keys import utc_second_key
from partgather.operators import decode, lasting, running, split
from partgather.operators.messages import input_metrics
from partgather.session import scratch_path, ship_to_workers
from partgather.sources.runs import finished_runs
from partgather.sources.sinks import append_versions, latest_by
from partgather.sources.tables import SCHEMAS
from partgather.streaming import abandoned
from partgather.streaming.state_fold import OUTPUT_SCHEMA, STATE_SCHEMA, make_fold


def table_glob(data_dir: str, name: str) -> str:
    """Stream path of table ``name``: a glob matching its file or folder, since
    the file source needs a directory or a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name``'s files under ``path`` with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def normalise_messages(messages: DataFrame) -> DataFrame:
    """Message rows in the fold's input shape; null keys are ignored."""
    return messages.where(F.col("key").isNotNull()).select(
        "key",
        F.col("seq").cast("string").alias("uid"),
        F.col("seq").alias("o1"),
        F.lit("").alias("o2"),
        F.lit(0).cast("bigint").alias("o3"),
        F.lit(0).cast("bigint").alias("o4"),
        "arrival_ms",
        "message_index",
        "to_complete_at",
    )


def _await(query) -> None:
    """Wait until the query has caught up with its source, however long that takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_fold(
    normalised: DataFrame,
    mode: str,
    sink: str,
    checkpoint: str,
    retention_ms: int | None = None,
    available_now: bool = True,
):
    """Fold a normalised stream per key into ``sink`` (parquet, append).
    Messages seen before, in this batch, an earlier one or before a restart,
    are dropped first by a deduplication on ``uid``."""
    ship_to_workers(normalised.sparkSession)
    out = normalised.dropDuplicates(["uid"]).groupBy("key").applyInPandasWithState(
        make_fold(mode, retention_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start(sink)
    if available_now:
        _await(q)
    return q


def _fold_job(spark, data_dir, name, mode, work=None, retention_ms=None):
    work = work or scratch_path(spark, f"stream-{name}")
    src = read_stream(spark, table_glob(data_dir, "part_messages"), "part_messages")
    run_fold(normalise_messages(src), mode, f"{work}/sink", f"{work}/checkpoint", retention_ms)
    return spark.read.parquet(f"{work}/sink")


def run_name(batch_id: int) -> str:
    """Name of a micro-batch as a run; names sort in the order of the batches."""
    return f"{batch_id:012d}"


def run_lasting_fold(messages: DataFrame, root: str, checkpoint: str) -> None:
    """Fold each micro-batch of new messages onto the tables under ``root``, one row per key and part.

    No task holds a whole key. A batch repeated after a failure changes nothing."""
    new = messages.dropDuplicates(["seq"]).writeStream.foreachBatch(lambda batch, n: lasting.fold_run(batch, root, run_name(n)))
    _await(new.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_steps(messages: DataFrame, steps: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """Write ``steps`` of each micro-batch, continued from what earlier ones have folded, and return all of them.

    A batch that is repeated after a failure replaces its own output."""

    def step_batch(batch: DataFrame, batch_id: int) -> None:
        if run_name(batch_id) in finished_runs(batch.sparkSession, f"{work}/tables"):
            return
        batch = batch.where(F.col("key").isNotNull()).persist()
        lasting.continue_steps(batch, f"{work}/tables", steps).write.mode("overwrite").parquet(f"{work}/steps/batch={batch_id}")
        lasting.fold_run(batch, f"{work}/tables", run_name(batch_id))
        batch.unpersist()

    _await(messages.writeStream.foreachBatch(step_batch).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return messages.sparkSession.read.parquet(f"{work}/steps")


def stream_running_aggregates(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-message part count and total, each message folded exactly once."""
    messages = read_stream(spark, table_glob(data_dir, "part_messages"), "part_messages").dropDuplicates(["seq"])
    found = run_steps(messages, running.running_aggregates, work or scratch_path(spark, "stream-running"))
    return found.select("seq", "key", "version", "completed_at", "n_parts", "is_complete")


def _lasting_tables(spark: SparkSession, data_dir: str, work: str | None) -> str:
    work = work or scratch_path(spark, "stream-tables")
    run_lasting_fold(read_stream(spark, table_glob(data_dir, "part_messages"), "part_messages"), f"{work}/tables", f"{work}/checkpoint")
    return f"{work}/tables"


def stream_materialize_aggregates(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The aggregates table kept current as messages stream in."""
    aggregates = lasting.read_aggregates(spark, _lasting_tables(spark, data_dir, work))
    return aggregates.select("key", "version", "completed_at", "n_parts", "payload_json")


def stream_materialize_completed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The completed table kept current; keys that stop being complete leave it."""
    completed = lasting.read_completed(spark, _lasting_tables(spark, data_dir, work))
    return completed.select("key", "version", "completed_at", "payload_json")


def stream_tap_output(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every change of the completed table written to an audit sink, counted by kind."""
    messages = read_stream(spark, table_glob(data_dir, "part_messages"), "part_messages").dropDuplicates(["seq"])
    changes = partial(running.completion_changelog, with_payload=False)
    return running.change_counts(run_steps(messages, changes, work or scratch_path(spark, "stream-audit")))


THREE_DAYS_MS = 259_200_000


def stream_expire_state(spark: SparkSession, data_dir: str, retention_ms: int = THREE_DAYS_MS, work: str | None = None) -> DataFrame:
    """Standing fold with retention: a key restarts after an idle gap and is
    gone once idle for longer than the retention before the latest arrival.

    Once the fold has caught up, every key that has gone idle gets one row in
    ``<work>/expired``. Its state stays, so a message that arrives late still
    continues the key and is never dropped."""
    work = work or scratch_path(spark, "stream-expire")
    folds = latest_by(_fold_job(spark, data_dir, "expire", "latest", work, retention_ms).where("op is null"), ["key"], "folded")
    newest = folds.select(F.max("last_arrival_ms")).scalar()
    live = F.col("last_arrival_ms") >= newest - F.lit(retention_ms)
    append_versions(folds.where(~live).select("key", "folded", F.lit("delete").alias("op"), "last_arrival_ms"), f"{work}/expired", version="folded")
    return folds.where(live).select("key", "start_seq", "completed_at", "n_parts")


def stream_completion_changelog(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upserts and deletes of the completed table as raw records stream in."""
    records = read_stream(spark, table_glob(data_dir, "topic_records"), "topic_records").dropDuplicates(["topic", "partition", "offset"])
    good = decode.good_messages(decode.decode_records(records))
    changes = run_steps(good, running.completion_changelog, work or scratch_path(spark, "stream-changelog"))
    return changes.select("seq.topic", "seq.partition", "seq.offset", "key", "version", "op", "completed_at", "payload_json")


def run_quarantine(decoded: DataFrame, good_sink: str, quarantine_sink: str, checkpoint: str):
    """Write good messages and rejected records of a decoded record stream to
    two sinks. Each micro-batch is written under its batch id with overwrite,
    so a batch replayed after a failure replaces its own output."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good, rejected = decode.skip_malformed(batch)
        good.drop("seq").write.mode("overwrite").parquet(f"{good_sink}/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_sink}/batch={batch_id}")

    q = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    _await(q)


def stream_read_and_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Decode input records as they stream in; good messages to one sink,
    rejected records to a quarantine sink. Returns the good-message sink."""
    work = work or scratch_path(spark, "stream-ingest")
    topics = spark.read.schema(SCHEMAS["input_topics"]).parquet(f"{data_dir.rstrip('/')}/input_topics.parquet")
    inputs = topics.where(F.col("role") == "input").select("topic", F.col("source").cast("int").alias("source"))
    src = read_stream(spark, table_glob(data_dir, "topic_records"), "topic_records").join(inputs, "topic")
    run_quarantine(decode.decode_records(src), f"{work}/good", f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/good").select(
        "topic", "partition", "offset", "key", "source", "arrival_ms", "message_index", "to_complete_at"
    )


def stream_gather_completed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Read the input topics as a stream, quarantine bad records and keep the aggregates and the
    completed table current; returns the completed table after the stream has caught up.

    One query does all of it and decodes each record once. Its tables are under ``<work>/tables``."""
    work = work or scratch_path(spark, "stream-gather")
    records = read_stream(spark, table_glob(data_dir, "topic_records"), "topic_records").dropDuplicates(["topic", "partition", "offset"])

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_records(batch).persist()
        good, rejected = decode.skip_malformed(decoded)
        rejected.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        lasting.fold_run(good, f"{work}/tables", run_name(batch_id))
        decoded.unpersist()

    _await(records.writeStream.foreachBatch(fold_batch).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return lasting.read_completed(spark, f"{work}/tables").select("key", "completed_at", "payload_json")


def stream_abandoned_requests(
    spark: SparkSession, data_dir: str, retention_ms: int = THREE_DAYS_MS, work: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Request keys that did not complete within the retention period, from the request log and the
    input topics as streams. Late records withdraw or correct earlier reports."""
    work = work or scratch_path(spark, "stream-abandoned")
    requests, records = (
        read_stream(spark, table_glob(data_dir, name), name, max_files).withColumn("is_request", F.lit(name == "part_requests"))
        for name in ("part_requests", "topic_records")
    )

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        asked = batch.where("is_request").select(SCHEMAS["part_requests"].names)
        arrived = batch.where("not is_request").select(SCHEMAS["topic_records"].names)
        abandoned.judge_batch(asked, arrived, f"{work}/tables", run_name(batch_id), retention_ms)
        batch.unpersist()

    both = requests.unionByName(records, allowMissingColumns=True)
    _await(both.writeStream.foreachBatch(judge_batch).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    return abandoned.read_abandoned(spark, f"{work}/tables")


def stream_tap_inputs(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Count messages per input as they stream past. Repeated messages, also
    across batches and restarts, count once (streaming deduplication on seq,
    whose state is spread by seq). Per-batch counts are job metrics."""
    work = work or scratch_path(spark, "stream-tap")
    src = read_stream(spark, table_glob(data_dir, "part_messages"), "part_messages")
    seen = src.where(F.col("key").isNotNull()).dropDuplicates(["seq"]).select("source", "key", "seq")
    seen = seen.observe("tap_inputs", *input_metrics("source_"))
    q = seen.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True
    ).start(f"{work}/audit")
    _await(q)
    audit = spark.read.parquet(f"{work}/audit")
    per_key = audit.groupBy("source", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.count(F.lit(1)).cast("bigint").alias("n_keys")
    )


def stream_split_requests(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """As requests arrive, split each distinct request once into routed part
    records published per input topic, with a receipt per request."""
    work = work or scratch_path(spark, "stream-split")
    src = read_stream(spark, table_glob(data_dir, "part_requests"), "part_requests").dropDuplicates(["request_id"])
    receipts = src.select(
        "request_id",
        utc_second_key(F.col("requested_at")).alias("key"),
        F.coalesce(F.col("to_complete_at"), F.lit(0)).cast("int").alias("to_complete_at"),
        "requested_at",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("request_id", "key", "to_complete_at").write.mode("overwrite").parquet(
            f"{work}/receipts/batch={batch_id}"
        )
        records = split.part_records(split.route_messages(split.expand_requests(batch), 3))
        records.select("topic", "request_id", "message_index", "record_key", "record_value").write.mode(
            "overwrite"
        ).partitionBy("topic").parquet(f"{work}/records/batch={batch_id}")

    q = receipts.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True
    ).start()
    _await(q)
    return spark.read.parquet(f"{work}/records").select(
        "request_id", "message_index", "topic", "record_key", "record_value"
    )
