"""Lost and abandoned parts against plain Python and reference SQL, over the samples."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import pytest

from partgather.operators import missing, store
from partgather.operators.split import stamp_request_keys
from partgather.plans import split_jobs, topic_jobs
from partgather.sources.tables import read_requests, read_table
from tests.helpers import bag


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} sample")


def arrived(spark, folder):
    """(key, part number) -> set of (timestamp, topic, partition, offset)."""
    found = defaultdict(set)
    for r in topic_jobs.good_records(spark, folder).select("key", "message_index", "seq").collect():
        found[r.key, r.message_index].add(tuple(r.seq))
    return found


def test_resent_parts_are_those_that_never_arrived(spark, folder):
    totals, received = defaultdict(int), defaultdict(set)
    for r in stamp_request_keys(read_requests(spark, folder)).where("to_complete_at >= 1").collect():
        totals[r.key] = max(totals[r.key], r.to_complete_at)
    for key, index in arrived(spark, folder):
        received[key].add(index)
    expected = {(k, i) for k, n in totals.items() if received[k] <= set(range(1, n + 1)) for i in set(range(1, n + 1)) - received[k]}
    rows = split_jobs.resend_missing_parts(spark, folder).collect()
    assert len(rows) == len(expected) and {(r.key, r.message_index) for r in rows} == expected
    for r in rows:
        assert (r.record_key, r.record_value) == (f'"{r.key}"', f'{{"messageIndex":{r.message_index},"toCompleteAt":{totals[r.key]}}}')
    assert {r.topic for r in rows} == {"parts.in.1", "parts.in.2", "parts.in.3"}


def test_gaps_of_a_huge_total_are_ranges(spark):
    parts = spark.createDataFrame([("k", i) for i in (1, 2, 5, 65536, 65537, 70000)] + [("full", 1), ("full", 2)], "key string, message_index int")
    totals = spark.createDataFrame([("k", 100_000_000), ("full", 2), ("none", 3), ("zero", 0)], "key string, total int")
    found = missing.missing_ranges(parts, totals).collect()
    assert {(r.key, r.first, r.last) for r in found if r.last <= 131072} == {
        ("k", 3, 4), ("k", 6, 65535), ("k", 65538, 69999), ("k", 70001, 131072), ("none", 1, 3)
    }
    assert sum(r.last - r.first + 1 for r in found if r.key == "k") == 100_000_000 - 6
    assert len(found) < 2000


def test_parts_lost_on_restore(spark, folder):
    newest = {}
    for backup, name in enumerate(("store_records", "recent_store_records")):
        for r in store.decode_stored_aggregates(read_table(spark, folder, name)).collect():
            if r.topic == store.AGGREGATE_STORE and not r.rejected and r.key is not None:
                newest[r.key] = max(newest.get(r.key, ((-1,),)), ((r.offset, r.partition, backup), r), key=lambda x: x[0])
    expected = []
    for (key, index), seqs in arrived(spark, folder).items():
        snapshot = newest.get(key, (None, None))[1]
        last_at = max(seqs)[0]
        if snapshot and not snapshot.is_delete and last_at <= snapshot.timestamp and index not in {e.message_index for e in snapshot.entries}:
            expected.append((key, index, len(seqs), last_at))
    assert bag(topic_jobs.parts_lost_on_restore(spark, folder).collect()) == bag(expected)
    assert expected
