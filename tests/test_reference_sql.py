"""Every job that has reference SQL returns exactly what the SQL returns,
on the smallest sample and on the sample with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from partgather.plans import gather_jobs, reference_sql, replay_jobs, split_jobs, table_jobs, topic_jobs
from partgather.streaming import jobs as stream_jobs
from partgather.streaming import reference_sql as stream_sql
from tests.conftest import duck_views
from tests.helpers import bag

MODULES = [gather_jobs, replay_jobs, split_jobs, table_jobs, topic_jobs, stream_jobs]
SQL = {**{n: reference_sql.load for n in reference_sql.available()}, **{n: stream_sql.load for n in stream_sql.available()}}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} sample")
    got = bag(job(name)(spark, data_dir).collect())
    want = bag(duck_views(data_dir).execute(SQL[name](name)).fetchall())
    assert got == want
