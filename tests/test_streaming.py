"""Standing jobs fed in several micro-batches, stopped and restarted from
their checkpoints between batches, end with the batch jobs' results."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F
from partgather.session import scratch_path
from partgather.sources.sinks import latest_by
from partgather.sources.tables import MESSAGE_SCHEMA, read_messages
from partgather.streaming import jobs


def _seq_order_parts(spark, small_dir, n_batches):
    """The sample's messages cut into ``n_batches`` frames in seq order."""
    msgs = read_messages(spark, small_dir).where(F.col("key").isNotNull())
    cuts = msgs.approxQuantile("seq", [i / n_batches for i in range(1, n_batches)], 0.0)
    bounds = [None] + cuts + [None]
    parts = []
    for i in range(n_batches):
        part = msgs
        if bounds[i] is not None:
            part = part.where(F.col("seq") > F.lit(int(bounds[i])))
        if bounds[i + 1] is not None:
            part = part.where(F.col("seq") <= F.lit(int(bounds[i + 1])))
        parts.append(part)
    return parts, msgs


def _write_in_seq_order_batches(spark, small_dir, n_batches):
    """Split the sample's messages into files that arrive in seq order."""
    parts, msgs = _seq_order_parts(spark, small_dir, n_batches)
    folder = scratch_path(spark, "stream-input")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/batch{i:02d}")
    return folder, msgs


def test_expired_generation_emits_delete(spark):
    # Made-up messages: key "a" is idle for longer than the retention of 3.
    rows = [(1, "a", 1, 0, 1, 2), (2, "a", 1, 1, 2, 2), (3, "a", 1, 10, 1, 1), (4, "b", 1, 20, 1, 1)]
    folder = scratch_path(spark, "stream-expiry-input")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    work = scratch_path(spark, "stream-expiry")
    src = spark.readStream.schema(MESSAGE_SCHEMA).parquet(folder)
    jobs.run_fold(jobs.normalise_messages(src), "changes", f"{work}/sink", f"{work}/ck", retention_ms=3)
    changes = sorted((r.key, r.o1, r.op) for r in spark.read.parquet(f"{work}/sink").collect())
    # "a" completes at seq 2, its generation expires before seq 3, which completes it again.
    assert changes == [("a", 2, "upsert"), ("a", 3, "delete"), ("a", 3, "upsert"), ("b", 4, "upsert")]


def test_custom_fold_stream_equals_batch_fold(spark, small_dir):
    from partgather.operators import fold
    from partgather.streaming.custom_fold import fold_stream

    parts, msgs = _seq_order_parts(spark, small_dir, 2)
    folder = scratch_path(spark, "custom-fold-input")
    work = scratch_path(spark, "custom-fold")
    spec = fold.standard_spec()
    for i, part in enumerate(parts):
        # A new file lands, the standing fold resumes from its checkpoint and stops.
        part.coalesce(1).write.parquet(f"{folder}/batch{i:02d}")
        src = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/*")
        q = fold_stream(src, spec).writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").start(
            f"{work}/sink"
        )
        q.processAllAvailable()
        q.stop()
    latest = latest_by(spark.read.parquet(f"{work}/sink"), ["key"], "folded").drop("folded")
    want = {tuple(r) for r in fold.cogroup_fold(msgs, spec).collect()}
    assert {tuple(r) for r in latest.collect()} == want
