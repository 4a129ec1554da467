"""The general keyed fold as a standing job.

Same contract as :func:`partgather.operators.fold.cogroup_fold`: the caller's
:class:`~partgather.operators.fold.FoldSpec` gives the initial state, a step
per input and how a state becomes an output row. Each key's state is kept
(pickled) in Spark's state store between micro-batches; within a batch a
key's messages fold in ``seq`` order. Messages seen before are dropped first
by a streaming deduplication on ``seq``. Every micro-batch emits the keys it
touched, with ``folded`` (messages folded so far) so that readers can keep
each key's latest row.
"""

from __future__ import annotations

import pickle
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from partgather.operators.fold import FoldSpec, fold_frame
from partgather.session import ship_to_workers

STATE = T.StructType([T.StructField("state", T.BinaryType()), T.StructField("folded", T.LongType())])


def fold_stream(messages: DataFrame, spec: FoldSpec, input_col: str = "source") -> DataFrame:
    """Streaming frame of ``spec.schema`` rows plus ``folded``, one per key per
    micro-batch that touched it. ``messages`` is a stream with ``key, seq``,
    ``input_col`` and the columns the steps read."""
    out_schema = T.StructType(list(spec.schema.fields) + [T.StructField("folded", T.LongType())])
    columns = out_schema.fieldNames()

    def fold(key_tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        key = key_tuple[0]
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        frame = pd.concat(frames, ignore_index=True)
        if state.exists:
            blob, folded = state.get
            current = pickle.loads(blob)
        else:
            current, folded = spec.init(), 0
        # Continue from the stored state: fold this batch's messages on top of it.
        current = fold_frame(spec, key, frame, start=current)
        folded += len(frame)
        state.update((pickle.dumps(current), folded))
        row = spec.emit(key, current)
        row["folded"] = folded
        yield pd.DataFrame([row], columns=columns)

    ship_to_workers(messages.sparkSession)
    tagged = (
        messages.where(F.col("key").isNotNull())
        .dropDuplicates(["seq"])
        .withColumn("input", F.col(input_col).cast("int"))
    )
    return tagged.groupBy("key").applyInPandasWithState(fold, out_schema, STATE, "append", GroupStateTimeout.NoTimeout)
