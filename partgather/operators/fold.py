"""A general keyed fold over several inputs with caller-supplied steps.

The caller gives an initial state, one step function per input and a
completion predicate; messages of all inputs are tagged with their input,
grouped by key and folded in ``seq`` order with ``applyInPandas``. State is a
plain Python value per key; the result schema is the caller's.

To keep one hot key from landing whole in one task, the caller may also give
``merge(earlier, later)`` combining the states of two consecutive runs of
messages. The messages of a key are then cut into ``seq``-contiguous chunks
(see :mod:`partgather.operators.ordered`), each chunk is folded on its own,
and the per-chunk states are merged in order; this is exact whenever folding
a run from the initial state and merging equals folding it on top of the
earlier state. Without ``merge`` each key is folded whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partgather.operators.ordered import CHUNK, DEFAULT_ROWS_PER_CHUNK, plan_chunks


@dataclass
class FoldSpec:
    """What to fold: ``init()`` makes a fresh state, ``steps[i](key, row,
    state)`` folds one message of input ``i`` (``steps[None]`` serves inputs
    without a step of their own), ``emit(key, state)`` turns a
    state into an output row (a dict matching ``schema``), and ``merge``
    (optional) combines the states of two consecutive runs."""

    init: Callable[[], Any]
    steps: dict[int, Callable[[str, Any, Any], Any]]
    emit: Callable[[str, Any], dict]
    schema: T.StructType
    merge: Callable[[Any, Any], Any] | None = None


_FRESH = object()


def fold_frame(spec: FoldSpec, key: str, pdf: pd.DataFrame, start: Any = _FRESH):
    """Fold one key's messages in ``seq`` order, from ``start`` (a state kept
    from earlier messages) or from ``spec.init()``."""
    state = spec.init() if start is _FRESH else start
    for row in pdf.sort_values("seq", kind="stable").itertuples(index=False):
        step = spec.steps.get(int(row.input), spec.steps.get(None))
        if step is None:
            raise KeyError(f"no step for input {row.input}")
        state = step(key, row, state)
    return state


def cogroup_fold(
    inputs: dict[int, DataFrame] | DataFrame,
    spec: FoldSpec,
    predicate: Callable[[Column], Column] | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    input_col: str = "source",
) -> DataFrame:
    """Fold several inputs per key.

    ``inputs`` maps an input number to a frame with ``key, seq`` and the
    columns the steps read, or is one frame whose ``input_col`` tells each
    row's input (several inputs stored in one table are then read once).
    Returns one row per key built by ``spec.emit``, plus ``is_complete`` when
    ``predicate`` (a function of the result frame's columns) is given.
    """
    from partgather.session import ship_to_workers

    ship_to_workers((inputs if isinstance(inputs, DataFrame) else next(iter(inputs.values()))).sparkSession)
    if isinstance(inputs, DataFrame):
        tagged = inputs.where(F.col("key").isNotNull()).withColumn("input", F.col(input_col).cast("int"))
    else:
        tagged = None
        for i, df in inputs.items():
            part = df.where(F.col("key").isNotNull()).withColumn("input", F.lit(int(i)))
            tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
        if tagged is None:
            raise ValueError("at least one input is required")
    tagged = tagged.dropDuplicates(["key", "input", "seq"])  # copies of a message fold once
    schema = spec.schema

    if spec.merge is None:
        def whole(key_tuple, pdf):
            key = key_tuple[0]
            return pd.DataFrame([spec.emit(key, fold_frame(spec, key, pdf))], columns=schema.fieldNames())

        out = tagged.groupBy("key").applyInPandas(whole, schema)
    else:
        import pickle

        chunker = plan_chunks(tagged, F.col("seq"), rows_per_chunk)
        chunked = chunker.assign(tagged, F.col("seq"))
        state_schema = T.StructType(
            [T.StructField("key", T.StringType()), T.StructField(CHUNK, T.IntegerType()), T.StructField("state", T.BinaryType())]
        )

        def per_chunk(key_tuple, pdf):
            key, chunk = key_tuple
            state = fold_frame(spec, key, pdf)
            return pd.DataFrame({"key": [key], CHUNK: [int(chunk)], "state": [pickle.dumps(state)]})

        states = chunked.groupBy("key", CHUNK).applyInPandas(per_chunk, state_schema)

        def combine(key_tuple, pdf):
            key = key_tuple[0]
            state = None
            for blob in pdf.sort_values(CHUNK)["state"]:
                part = pickle.loads(blob)
                state = part if state is None else spec.merge(state, part)
            return pd.DataFrame([spec.emit(key, state)], columns=schema.fieldNames())

        # One small state per chunk reaches the per-key merge.
        out = states.groupBy("key").applyInPandas(combine, schema)
    if predicate is not None:
        out = out.withColumn("is_complete", predicate(out))
    return out


def standard_spec() -> FoldSpec:
    """The gatherer's own fold: upsert ``part -> arrival time`` into an
    insertion-ordered map and overwrite the declared total; the same step on
    every input. Its merge replays the later run's entries onto the earlier
    state, which is exact because the later run's map already holds each
    part's latest time in first-arrival order."""

    def init():
        return {"completed_at": 0, "payload": {}}

    def step(key, row, state):
        state["payload"][int(row.message_index)] = str(int(row.arrival_ms))
        state["completed_at"] = int(row.to_complete_at)
        return state

    def merge(earlier, later):
        for part, ms in later["payload"].items():
            earlier["payload"][part] = ms
        earlier["completed_at"] = later["completed_at"]
        return earlier

    def emit(key, state):
        payload = state["payload"]
        body = ",".join(f'"{k}":"{v}"' for k, v in payload.items())
        return {
            "key": key,
            "completed_at": state["completed_at"],
            "n_parts": len(payload),
            "payload_json": "{" + body + "}",
        }

    schema = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("completed_at", T.IntegerType()),
            T.StructField("n_parts", T.IntegerType()),
            T.StructField("payload_json", T.StringType()),
        ]
    )
    return FoldSpec(init=init, steps={None: step}, emit=emit, schema=schema, merge=merge)
