"""Estimates stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from partgather.operators import decode
from partgather.plans import table_jobs
from partgather.sources.tables import read_topic_records


def test_distinct_keys_per_topic_within_five_percent(spark, small_dir):
    good = decode.good_messages(decode.decode_records(read_topic_records(spark, small_dir)))
    exact = {r.topic: (r.k, r.n) for r in good.groupBy("topic").agg(F.count_distinct("key").alias("k"), F.count(F.lit(1)).alias("n")).collect()}
    est = {r.topic: (r.approx_keys, r.n_records) for r in table_jobs.approx_distinct_keys_per_topic(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    for topic, (k, n) in exact.items():
        assert abs(est[topic][0] - k) <= 0.05 * k
        assert est[topic][1] == n


def test_heavy_keys_bounds(spark, small_dir):
    good = decode.good_messages(decode.decode_records(read_topic_records(spark, small_dir)))
    total = good.count()
    exact = {r.key: r["count"] for r in good.groupBy("key").count().collect()}
    got = {r.key: r.est_records for r in table_jobs.approx_heavy_keys(spark, small_dir).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.01 * total)
    assert all(exact[k] >= 0.005 * total and abs(got[k] - exact[k]) <= 0.001 * total for k in got)
