"""Tables that runs continue, against a plain fold of the same made-up messages."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from partgather.plans.table_jobs import gather_in_daily_runs
from partgather.sources.tables import read_table
from partgather.streaming import jobs
from tests.helpers import bag

SCHEMA = "seq long, key string, source int, arrival_ms long, message_index int, to_complete_at int"
DAY = 86_400_000


def made_up_messages(seed: int, n: int, days: int):
    """Messages with a hot key, late arrivals, repeated parts, changing totals, copies and odd keys."""
    rng = random.Random(seed)
    keys = ["20260302101500", "20260303101500", "", " 2026", None]
    rows = []
    for seq in range(n):
        key = "20260302000000" if seq % 3 == 0 else rng.choice(keys)
        rows.append((seq, key, 1, rng.randrange(days) * DAY + seq, rng.randrange(40 if seq % 3 == 0 else 5), rng.choice([3, 4, 5, 40])))
    return rows + rows[:20]


def plain_fold(rows, run_of):
    """Reports of the runs and the final state of every key."""
    state, reports, total = {}, [], 0
    for run in sorted({run_of(r) for r in rows}):
        own = sorted({r for r in rows if run_of(r) == run and r[1] is not None})
        was = {k: s["total"] == len(s["parts"]) for k, s in state.items()}
        for seq, key, _, ms, index, declared in own:
            s = state.setdefault(key, {"parts": {}, "n": 0})
            s["parts"][index] = ms
            s["total"], s["n"] = declared, s["n"] + 1
        touched = {r[1] for r in own}
        change = Counter((was.get(k, False), state[k]["total"] == len(state[k]["parts"])) for k in touched)
        total += change[False, True] - change[True, False]
        reports.append((run, len(own), len(touched), change[False, True], change[True, False], total))
    return reports, state


def payload(parts):
    return "{" + ",".join(f'"{i}":"{ms}"' for i, ms in parts.items()) + "}"


def test_daily_runs_go_on_with_new_days_only(spark, tmp_path):
    rows, work = made_up_messages(3, 300, 4), str(tmp_path / "work")
    for name, days in (("a", (0, 1)), ("b", (2, 3))):
        # the second folder no longer holds the days that are done
        data = spark.createDataFrame([r for r in rows if r[3] // DAY in days], SCHEMA)
        data.write.parquet(str(tmp_path / name / "part_messages.parquet"))
        found = gather_in_daily_runs(spark, str(tmp_path / name), work)
    expected, _ = plain_fold(rows, lambda r: r[3] // DAY)
    assert sorted(((r[0].toordinal() - 719163, *r[1:]) for r in found.collect())) == expected


@pytest.mark.parametrize("records", [False, True])
def test_steps_of_streams_go_on_after_restarts(spark, small_dir, tmp_path, records):
    """Batches that arrive in order, with a restart after each, give the steps of all messages at once."""
    name, order = ("topic_records", "timestamp") if records else ("part_messages", "seq")
    job = jobs.stream_completion_changelog if records else jobs.stream_running_aggregates
    whole, data = read_table(spark, small_dir, name), tmp_path / "data"
    number = F.col(order).cast("double")
    cuts = whole.select(number.alias("at")).approxQuantile("at", [0.2, 0.7], 0)
    for low, high in zip([float("-inf"), *cuts], [*cuts, float("inf")]):
        piece = whole.where((number > low) & (number <= high))
        piece.coalesce(1).write.mode("append").parquet(str(data / f"{name}.parquet"))
        found = job(spark, str(data), work=str(tmp_path / "work"))
    assert found.inputFiles() and bag(found.collect()) == bag(job(spark, small_dir).collect())
