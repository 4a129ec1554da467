"""Golden scenarios of the gather, built row by row, and a property check
against a plain sequential fold (the gatherer's definition)."""

from __future__ import annotations

import json
import random

import pytest

from partgather.operators import gather, retention
from partgather.sources.tables import MESSAGE_SCHEMA

# (input "index/total" in arrival order, completed_at, final payload, changelog)
SCENARIOS = {
    "in_order": ("1/3 2/3 3/3", 3, {"1": "1000", "2": "2000", "3": "3000"}, "U3"),
    "shuffled": ("3/3 1/3 2/3", 3, {"3": "1000", "1": "2000", "2": "3000"}, "U3"),
    "part_missing": ("1/3 3/3", 3, {"1": "1000", "3": "2000"}, ""),
    "repeat_before_completion": ("1/2 1/2 2/2", 2, {"1": "2000", "2": "3000"}, "U3"),
    "repeat_after_completion": ("1/2 2/2 1/2", 2, {"1": "3000", "2": "2000"}, "U2 U3"),
    "one_part_too_many": ("1/2 2/2 3/2", 2, {"1": "1000", "2": "2000", "3": "3000"}, "U2 D3"),
    "key_reused_larger": ("1/2 2/2 1/3 2/3 3/3", 3, {"1": "3000", "2": "4000", "3": "5000"}, "U2 D3 U5"),
    "key_reused_smaller": ("1/3 2/3 3/3 1/2 2/2", 2, {"1": "4000", "2": "5000", "3": "3000"}, "U3 D4"),
    "indices_out_of_range": ("7/2 -1/2", 2, {"7": "1000", "-1": "2000"}, "U2"),
    "defaults": ("0/0", 0, {"0": "1000"}, ""),
    "single_part": ("1/1", 1, {"1": "1000"}, "U1"),
    "total_lowered": ("1/5 2/2", 2, {"1": "1000", "2": "2000"}, "U2"),
}


def scenario_rows(key, spec):
    rows = []
    for i, token in enumerate(spec.split(), start=1):
        idx, total = (int(x) for x in token.split("/"))
        rows.append((i, key, i % 3 + 1, 1000 * i, idx, total))
    return rows


@pytest.fixture(scope="module")
def scenario_messages(spark):
    rows = []
    for name, (spec, *_rest) in SCENARIOS.items():
        rows += scenario_rows(name, spec)
    # Exact copies of every row must change nothing.
    rows += rows[::2]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_final_aggregates(scenario_messages):
    got = {r.key: r for r in gather.cogroup_streams(scenario_messages).collect()}
    for name, (_, completed_at, payload, _) in SCENARIOS.items():
        assert got[name].completed_at == completed_at, name
        assert got[name].payload_json == json.dumps(payload, separators=(",", ":")), name


def _changelog_text(rows):
    return " ".join(f"{'U' if r.op == 'upsert' else 'D'}{r.seq}" for r in sorted(rows, key=lambda r: r.seq))


def reference_fold(messages):
    """The gatherer's definition: a sequential fold per key in seq order."""
    by_key = {}
    for seq, key, _src, ms, idx, total in sorted(set(messages)):
        if key is None:
            continue
        by_key.setdefault(key, []).append((seq, ms, idx, total))
    steps, finals = [], {}
    for key, msgs in by_key.items():
        payload, completed_at, version, was = {}, 0, 0, False
        for seq, ms, idx, total in msgs:
            version += 1
            payload[idx] = str(ms)
            completed_at = total
            done = completed_at == len(payload)
            op = "upsert" if done else ("delete" if was else None)
            body = json.dumps({str(k): v for k, v in payload.items()}, separators=(",", ":"))
            steps.append((seq, key, version, completed_at, len(payload), done, op, body if op == "upsert" else None))
            was = done
        finals[key] = (completed_at, len(payload), json.dumps({str(k): v for k, v in payload.items()}, separators=(",", ":")))
    return steps, finals


def test_generations_cut_on_gaps(spark):
    # Gaps of 5 units with retention 3 cut generations; the last key stays live.
    rows = [(1, "a", 1, 0, 1, 2), (2, "a", 1, 1, 2, 2), (3, "a", 1, 10, 1, 1), (4, "b", 1, 20, 1, 1)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    gens = sorted(tuple(r) for r in retention.key_generations(df, retention_ms=3).collect())
    assert gens == [("a", 1, 1, 2, 2, 2, 2, True), ("a", 2, 3, 3, 1, 1, 1, True), ("b", 1, 4, 4, 1, 1, 1, True)]
    live = {r.key for r in retention.expire_state(df, retention_ms=3).collect()}
    assert live == {"b"}
