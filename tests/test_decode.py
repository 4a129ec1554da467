"""Decoding keys, messages and stored aggregates, and encode/decode round trips."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partgather.functions.json_codec import encode_key, encode_message_value, with_decoded_aggregate, with_decoded_key, with_decoded_message
from partgather.operators import decode

VALUE_CASES = [
    (b'{"messageIndex":1,"toCompleteAt":3}', "good", 1, 3),
    (b'{"messageIndex":1,"toCompleteAt":3,"x":1}', "good", 1, 3),
    (b"{}", "good", 0, 0),
    (b'{"messageIndex":null,"toCompleteAt":3}', "good", 0, 3),
    (b'{"messageIndex":"2","toCompleteAt":3}', "good", 2, 3),
    (b'{"messageIndex":2.9,"toCompleteAt":3}', "good", 2, 3),
    (b'{"messageIndex":-2.9,"toCompleteAt":3}', "good", -2, 3),
    (b'{ "toCompleteAt" : 3,\n  "messageIndex" : 2 }', "good", 2, 3),
    (b'{"messageIndex":"x","toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":true,"toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":2147483648,"toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":"2147483648","toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":[1],"toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":1,"messageIndex":1,"toCompleteAt":3}', "rejected_value", None, None),
    (b'{"messageIndex":1,"toCompl', "rejected_value", None, None),
    (b"[1,2]", "rejected_value", None, None),
    (b"", "rejected_value", None, None),
    (b'{"messageIndex":1,"toCompleteAt":3,"note":"\xff\xfe"}', "rejected_value", None, None),
    (b"null", "dropped_value", None, None),
    (None, "dropped_value", None, None),
]

KEY_CASES = [
    (b'"k"', "good", "k"),
    (b'""', "good", ""),
    (b"123", "good", "123"),
    (b' "20260302051916"\n', "good", "20260302051916"),
    (b'"a\\u0041 "', "good", "aA "),
    (b"k", "rejected_key", None),
    (b'{"key":"k"}', "rejected_key", None),
    (b'["k"]', "rejected_key", None),
    (b"null", "dropped_key", None),
    (None, "dropped_key", None),
]

RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
TS = datetime.datetime(2026, 3, 2, 12, 0, 0)


def test_value_cases(spark):
    rows = [(b'"k"', v, "parts.in.2", 0, i, TS) for i, (v, *_rest) in enumerate(VALUE_CASES)]
    got = {r.offset: r for r in decode.decode_records(spark.createDataFrame(rows, RECORD)).collect()}
    for i, (_, outcome, idx, total) in enumerate(VALUE_CASES):
        r = got[i]
        assert (r.outcome, r.message_index, r.to_complete_at) == (outcome, idx, total), VALUE_CASES[i]
        assert (r.error is not None) == outcome.startswith("rejected")
        assert r.source == 2


def test_key_cases_and_precedence(spark):
    good_value = b'{"messageIndex":1,"toCompleteAt":1}'
    rows = [(k, good_value, "parts.in.1", 0, i, TS) for i, (k, *_rest) in enumerate(KEY_CASES)]
    # A bad key wins over a bad value, and a bad value over a null key.
    rows += [(b"k", b"[1]", "parts.in.1", 1, 0, TS), (None, b"[1]", "parts.in.1", 1, 1, TS)]
    got = {(r.partition, r.offset): r for r in decode.decode_records(spark.createDataFrame(rows, RECORD)).collect()}
    for i, (_, outcome, key) in enumerate(KEY_CASES):
        assert (got[(0, i)].outcome, got[(0, i)].decoded_key) == (outcome, key), KEY_CASES[i]
    assert got[(1, 0)].outcome == "rejected_key"
    assert got[(1, 1)].outcome == "rejected_value"


def test_skip_malformed_accounts_for_every_record(spark):
    rows = [(b'"k"', v, "parts.in.1", 0, i, TS) for i, (v, *_rest) in enumerate(VALUE_CASES)]
    decoded = decode.decode_records(spark.createDataFrame(rows, RECORD))
    good, rejected = decode.skip_malformed(decoded)
    dropped = decoded.where(F.col("outcome").isin(*decode.DROPPED))
    assert good.count() + rejected.count() + dropped.count() == len(rows)
    assert rejected.where(F.col("error").isNull() | (F.col("error") == "")).count() == 0
    raw = {r.offset: r.value for r in rejected.collect()}
    for off, value in raw.items():
        assert value == VALUE_CASES[off][0]


def test_decoding_tasks_do_not_grow_with_the_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decode, "TASK_BYTES", 1000, raising=False)
    rows = spark.range(2000).selectExpr("'parts.in.1' topic", "0 partition", "id offset", "timestamp_millis(id) timestamp", "cast('1' as binary) key", "cast(uuid() as binary) value")
    rows.write.parquet(f"{tmp_path}/records")
    spark.range(1).selectExpr("'parts.in.1' topic", "1 source").write.parquet(f"{tmp_path}/topics")
    records, topics = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("records", "topics"))
    for given in (records, records.join(topics, "topic")):
        sizes = [len(part) for part in decode.decode_records(given).rdd.glom().collect()]
        assert sum(sizes) == 2000 and max(sizes) < 200


def test_encode_then_decode_is_identity(spark):
    # Made-up keys with characters that need escaping.
    keys = ["20260302051916", "", ' "quoted" ', "back\\slash", "tab\tnew\nline", "é"]
    rows = [(k, i - 2, 3 * i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, i int, n int")
    enc = df.select(
        F.encode(encode_key(F.col("key")), "UTF-8").alias("key"),
        F.encode(encode_message_value(F.col("i"), F.col("n")), "UTF-8").alias("value"),
        F.lit("parts.in.1").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = sorted((r.decoded_key, r.message_index, r.to_complete_at) for r in decode.decode_records(enc).collect())
    assert back == sorted(rows)


def test_stored_aggregate_keeps_stored_order(spark):
    rows = [
        ('{"completedAt":3,"payload":{"2":"b","1":"a","10":"c"}}',),
        ('{"completedAt":"3x","payload":{}}',),
        ('{"completedAt":2,"payload":{"x":"a"}}',),
        ('{"completedAt":2,"payload":{"1":5}}',),
        ('{"completedAt":2,"payload":{"1":"a","1":"b"}}',),
        ('{"completedAt":2,"payload":{}}',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "v string").withColumn("raw", F.encode("v", "UTF-8"))
    got = [r.d for r in with_decoded_aggregate(df, "raw", "d").collect()]
    assert got[0].state == "ok" and [e.message_index for e in got[0].entries] == [2, 1, 10]
    assert [g.state for g in got[1:]] == ["bad", "bad", "bad", "bad", "ok", "null"]


@pytest.mark.parametrize("name", ["reject_reasons_summary"])
def test_outcomes_cover_the_sample(spark, small_dir, name):
    from partgather.plans import topic_jobs
    from partgather.sources.tables import read_topic_records

    total = read_topic_records(spark, small_dir).count()
    counted = sum(r.n_records for r in getattr(topic_jobs, name)(spark, small_dir).collect())
    assert counted == total


def test_plain_and_parsed_records_follow_the_same_rules(spark):
    """Records in the usual form are read by a pattern, all others by the parser. The odd ones are made up for this test."""
    values = {
        '{"messageIndex":3,"toCompleteAt":7}': (3, 7),
        '{ "messageIndex" : -1.9,\n "toCompleteAt" : 0 }\n': (-1, 0),
        '{"messageIndex":-0.5,"toCompleteAt":2147483647}': (0, 2147483647),
        '{"toCompleteAt":7,"messageIndex":"3"}': (3, 7),
        '{"messageIndex":1e1,"toCompleteAt":7}': (10, 7),
        '{"messageIndex":03,"toCompleteAt":7}': None,
        '{"messageIndex":3,"toCompleteAt":2147483648}': None,
        '{"messageIndex":3,"toCompleteAt":7}}': None,
        '{"messageIndex":3,"toCompleteAt":7,"toCompleteAt":7}': None,
    }
    rows = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    found = with_decoded_message(rows, "value", "m").select(F.col("value").cast("string"), "m.*").collect()
    assert {r["value"]: (r["message_index"], r["to_complete_at"]) if r["state"] == "ok" else None for r in found} == values
    assert all((r["error"] is None) == (r["state"] == "ok") for r in found)

    keys = {'"a b"': "a b", '"a"\n': "a", r'"a"': "a", '"é"': "é", '""': "", " 12 ": "12", '"a""b"': None, '"a\n"': None, '"a': None}
    rows = spark.createDataFrame([(k.encode(),) for k in keys], "key binary")
    found = with_decoded_key(rows, "key", "k").select(F.col("key").cast("string"), "k.*").collect()
    assert {r["key"]: r["value"] for r in found} == keys
