"""Tables and standing jobs that later runs continue, and strict decoding, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partgather.functions.json_codec import with_decoded_aggregate, with_decoded_key, with_decoded_message
from partgather.operators.fold import FoldSpec, cogroup_fold
from partgather.operators.ingest import ingest_records, read_good, replay_quarantine
from partgather.operators.retention import expire_state
from partgather.plans.table_jobs import read_completed_table, update_completed_table
from partgather.sources.sinks import append_to_log, compact_log, read_compacted
from partgather.streaming import jobs

MESSAGE = '{"messageIndex":1,"toCompleteAt":3}'


def messages(spark, rows):
    schema = "seq long, key string, source int, arrival_ms long, message_index int, to_complete_at int"
    return spark.createDataFrame([(seq, "k", 4, 1000 + seq, index, total) for seq, index, total in rows], schema)


@pytest.mark.parametrize(
    ("decoder", "text", "state"),
    [
        (with_decoded_message, MESSAGE, "ok"),
        (with_decoded_message, f" {MESSAGE}\n", "ok"),
        (with_decoded_message, f"{MESSAGE} trailing", "bad"),
        (with_decoded_message, f"{MESSAGE}" + "}", "bad"),
        (with_decoded_message, f"{MESSAGE} {MESSAGE}", "bad"),
        (with_decoded_message, f"{MESSAGE},{MESSAGE}", "bad"),
        (with_decoded_message, "null", "null"),
        (with_decoded_message, "", "bad"),
        (with_decoded_key, '"k"', "ok"),
        (with_decoded_key, "123", "ok"),
        (with_decoded_key, "null", "null"),
        (with_decoded_key, '"k" junk', "bad"),
        (with_decoded_key, "123 abc", "bad"),
        (with_decoded_aggregate, '{"completedAt":1,"payload":{"1":"5"}}', "ok"),
        (with_decoded_aggregate, '{"completedAt":1,"payload":{"1":"5"}} x', "bad"),
        (with_decoded_aggregate, '{"completedAt":1,"payload":{"1":"5"}}}', "bad"),
    ],
)
def test_text_after_the_json_value_is_rejected(spark, decoder, text, state):
    raw = spark.createDataFrame([(bytearray(text.encode()),)], "raw binary")
    assert decoder(raw, "raw", "out").select("out.state").first()[0] == state


def test_late_message_takes_a_key_out_of_the_completed_table(spark, tmp_path):
    path = str(tmp_path / "completed")
    first = [(1, 1, 2), (3, 2, 2)]
    update_completed_table(messages(spark, first), path)
    assert read_completed_table(spark, path).count() == 1
    update_completed_table(messages(spark, [*first, (2, 3, 2)]), path)
    assert read_completed_table(spark, path).count() == 0


def test_copies_of_a_message_fold_once(spark):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])
    spec = FoldSpec(
        init=lambda: 0, steps={4: lambda key, row, n: n + 1}, schema=schema, emit=lambda key, n: {"key": key, "n": n}
    )
    assert cogroup_fold(messages(spark, [(1, 1, 2), (1, 1, 2), (2, 2, 2)]), spec).first()["n"] == 2


def test_standing_job_resumes_in_its_work_folder(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    messages(spark, [(1, 1, 2)]).write.parquet(f"{data}/part_messages.parquet")
    assert jobs.stream_tap_inputs(spark, data, work=work).first()["n_messages"] == 1
    messages(spark, [(1, 1, 2), (2, 2, 2)]).write.mode("append").parquet(f"{data}/part_messages.parquet")
    counts = jobs.stream_tap_inputs(spark, data, work=work).select(F.col("source"), "n_messages").collect()
    assert [tuple(r) for r in counts] == [(4, 2)]


def test_expiry_follows_fold_order_when_clocks_disagree(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    schema = "seq long, key string, source int, arrival_ms long, message_index int, to_complete_at int"
    # "a" is live by its largest arrival, not its last one; "b" goes on with a lower clock; "c" is idle.
    batches = [
        [(1, "c", 1, 10, 1, 1), (2, "a", 1, 100, 1, 2), (3, "a", 1, 90, 2, 2), (4, "b", 1, 100, 1, 2)],
        [(5, "b", 1, 95, 2, 2), (6, "d", 1, 104, 1, 1)],
    ]
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{data}/part_messages.parquet")
        got = {tuple(r) for r in jobs.stream_expire_state(spark, data, retention_ms=10, work=work).collect()}
        stored = spark.read.schema(schema).parquet(f"{data}/part_messages.parquet")
        assert got == {tuple(r) for r in expire_state(stored, retention_ms=10).collect()}
    assert {key for key, *_ in got} == {"a", "b", "d"}
    assert [(r.key, r.op) for r in spark.read.parquet(f"{work}/expired").collect()] == [("c", "delete")]


def test_compaction_keeps_the_latest_version(spark, tmp_path):
    log = str(tmp_path / "log")

    def rows():
        return sorted(tuple(r) for r in read_compacted(spark, log).collect())

    append_to_log(spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "key string, version long"), log)
    for _ in range(2):
        compact_log(spark, log, "key", "version")
        assert rows() == [("a", 2), ("b", 1)]
    # a compaction that died left files, but no mark that it was finished
    spark.createDataFrame([("a", 2)], "key string, version long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log}/generation=9")
    assert rows() == [("a", 2), ("b", 1)]
    append_to_log(spark.createDataFrame([("b", 3)], "key string, version long"), log)
    compact_log(spark, log, "key", "version")
    assert rows() == [("a", 2), ("b", 3)]


def test_replayed_records_join_the_messages_once(spark, tmp_path):
    def records(rows):
        rows = [("parts.in.1", 0, offset, b'"k"', value.encode()) for offset, value in rows]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
        return frame.withColumn("timestamp", F.timestamp_seconds(F.lit(1)))

    table = str(tmp_path / "table")
    ingest_records(records([(1, MESSAGE)]), table)
    # Made-up quarantine: one record that is stored already, one good, one broken, one to drop.
    quarantine = records([(1, MESSAGE), (2, MESSAGE), (2, MESSAGE), (3, "{"), (4, "null")])
    for n in range(2):
        left = str(tmp_path / f"left{n}")
        replay_quarantine(quarantine, table, left)
        assert sorted((r.offset, r.replayed) for r in read_good(spark, table).collect()) == [(1, False), (2, True)]
        assert [(r.offset, bytes(r.value)) for r in spark.read.parquet(left).collect()] == [(3, b"{")]
