"""The command-line runner lists every job and finds them by name."""

from __future__ import annotations

import pytest

from partgather.__main__ import find_job, job_names
from partgather.plans import gather_jobs
from partgather.streaming import jobs as stream_jobs


def test_lists_batch_and_standing_jobs():
    names = job_names()
    assert "filter_completed" in names and "stream_running_aggregates" in names
    assert find_job("filter_completed") is gather_jobs.filter_completed
    assert find_job("stream_running_aggregates") is stream_jobs.stream_running_aggregates


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
