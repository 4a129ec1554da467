"""Split then gather, publish then read, and rerun-safe tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from partgather.operators import decode, publish, split
from partgather.plans import split_jobs, table_jobs, topic_jobs
from partgather.session import scratch_path
from partgather.sources.sinks import read_latest
from partgather.sources.tables import read_messages, read_requests


def test_split_then_gather_completes_unique_keys(spark, small_dir):
    out = split_jobs.split_then_gather_roundtrip(spark, small_dir)
    assert out.where((F.col("n_requests") == 1) & ~F.col("is_complete")).count() == 0
    routed = split_jobs.route_messages(spark, small_dir)
    total = routed.count()
    shares = [r["count"] / total for r in routed.groupBy("source").count().collect()]
    assert len(shares) == 3 and all(0.30 <= s <= 0.37 for s in shares)


def test_expand_counts_every_positive_total(spark, small_dir):
    receipts = split.stamp_request_keys(read_requests(spark, small_dir))
    want = receipts.where("to_complete_at > 0").agg(F.sum("to_complete_at")).first()[0]
    assert split.expand_requests(receipts).count() == want


def test_publish_then_decode_returns_the_messages(spark, small_dir):
    msgs = read_messages(spark, small_dir).where(F.col("key").isNotNull())
    path = scratch_path(spark, "publish-test")
    publish.publish_records(publish.message_records(msgs), path)
    back = publish.read_published(spark, path).withColumn("partition", F.lit(0))
    decoded = decode.decode_records(back).where("outcome = 'good'")
    got = {(r.offset, r.decoded_key, r.message_index, r.to_complete_at) for r in decoded.collect()}
    want = {(r.seq, r.key, r.message_index, r.to_complete_at) for r in msgs.collect()}
    assert got == want


def test_aggregates_table_rerun_and_append(spark, small_dir):
    msgs = read_messages(spark, small_dir)
    path = scratch_path(spark, "agg-test")
    first = msgs.where(F.col("arrival_ms") < F.lit(1773619200000))
    table_jobs.update_aggregates_table(first, path)
    table_jobs.update_aggregates_table(first, path)
    n_files_rows = spark.read.parquet(path).count()
    assert n_files_rows == read_latest(spark, path).count()
    table_jobs.update_aggregates_table(msgs, path)
    whole = table_jobs.materialize_aggregates(spark, small_dir)
    got = sorted(tuple(r) for r in read_latest(spark, path).select(*whole.columns).collect())
    assert got == sorted(tuple(r) for r in whole.collect())


def test_ingest_rerun_adds_no_rows(spark, small_dir):
    from partgather.operators import ingest
    from partgather.sources.tables import read_topic_records

    path = scratch_path(spark, "ingest-test")
    counts = ingest.ingest_records(read_topic_records(spark, small_dir), path)
    n = spark.read.parquet(f"{path}/records").count()
    ingest.ingest_records(read_topic_records(spark, small_dir), path)
    assert spark.read.parquet(f"{path}/records").count() == n
    assert sum(counts.values()) == read_topic_records(spark, small_dir).count()


def test_restore_without_new_records_keeps_snapshot(spark, small_dir):
    out = topic_jobs.restore_and_resume_aggregates(spark, small_dir)
    assert out.where(F.col("completed_at").isNull()).count() == 0
    assert out.select("key").distinct().count() == out.count()


def test_late_records_same_with_many_chunks(spark, small_dir):
    from partgather.operators import late
    from partgather.sources.tables import read_topic_records

    recs = read_topic_records(spark, small_dir)
    one = sorted(tuple(r) for r in late.late_records(recs).collect())
    many = sorted(tuple(r) for r in late.late_records(recs, rows_per_chunk=300).collect())
    assert one == many and len(one) > 0


def test_reconciliation_matches_a_direct_count(spark, small_dir):
    from partgather.sources.tables import read_topic_records

    out = {r.key: tuple(r)[1:] for r in split_jobs.request_delivery_reconciliation(spark, small_dir).collect()}
    receipts = split.stamp_request_keys(read_requests(spark, small_dir)).collect()
    good = decode.good_messages(decode.decode_records(read_topic_records(spark, small_dir))).collect()
    asked = {}
    for r in receipts:
        if r.to_complete_at >= 1:
            asked.setdefault(r.key, []).append(((r.requested_at, r.request_id), r.to_complete_at))
    arrived = {}
    for g in good:
        arrived.setdefault(g.key, []).append(g.message_index)
    want = {}
    for key, reqs in asked.items():
        declared = max(reqs)[1]
        top = max(n for _, n in reqs)
        idx = arrived.get(key, [])
        received = len({i for i in idx if 1 <= i <= top})
        extra = sum(1 for i in idx if not 1 <= i <= top)
        want[key] = (len(reqs), declared, top, received, top - received, extra)
    assert out == want


def test_general_fold_merges_chunks_exactly(spark, small_dir):
    from partgather.operators import fold, gather

    msgs = read_messages(spark, small_dir)
    spec = fold.standard_spec()
    whole = {tuple(r) for r in fold.cogroup_fold(msgs, spec).collect()}
    chunked = {tuple(r) for r in fold.cogroup_fold(msgs, spec, rows_per_chunk=97).collect()}
    agg = gather.cogroup_streams(msgs).select("key", "completed_at", "n_parts", "payload_json")
    assert whole == chunked == {tuple(r) for r in agg.collect()}


def test_split_records_decode_back_and_spread(spark, small_dir):
    records = split_jobs.split_requests_to_topics(spark, small_dir)
    as_raw = records.select(
        F.encode("record_key", "UTF-8").alias("key"),
        F.encode("record_value", "UTF-8").alias("value"),
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        "request_id",
    )
    back = decode.decode_records(as_raw).select("request_id", "decoded_key", "message_index", "to_complete_at", "outcome")
    assert back.where("outcome != 'good'").count() == 0
    expanded = {(r.request_id, r.key, r.message_index, r.to_complete_at) for r in split_jobs.expand_requests(spark, small_dir).collect()}
    assert {(r.request_id, r.decoded_key, r.message_index, r.to_complete_at) for r in back.collect()} == expanded
    total = records.count()
    shares = [r["count"] / total for r in records.groupBy("topic").count().collect()]
    assert len(shares) == 3 and all(0.30 <= s <= 0.37 for s in shares)


def test_range_expansion_across_blocks(spark):
    from partgather.operators.ranges import explode_range

    # Made-up totals: none, negative, within one block and spanning several.
    df = spark.createDataFrame([(1, 0), (2, -3), (3, 5), (4, 23), (5, None)], "id long, n int")
    got = sorted((r.id, r.i) for r in explode_range(df, "n", "i", block=4).collect())
    want = sorted([(3, i) for i in range(1, 6)] + [(4, i) for i in range(1, 24)])
    assert got == want
