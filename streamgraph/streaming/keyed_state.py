"""A DGIM sketch per key in Spark's own state store, for streams of very many keys.

:class:`~streamgraph.streaming.jobs.DgimStreamJob` keeps all sketches in one table and writes
it anew with each batch. Here a batch reads and writes only the sketches of keys that it
holds rows of, so a feed that is silent costs nothing, however many such feeds there are.
State is part of the query's checkpoint: Spark restores it after a restart or the loss of an
executor.

A sketch needs of a batch only how many rows and ones it has and which of its last ``n`` rows
are ones. These are worked out where the rows are read; the rows of a busy key are never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamgraph.operators.dgim import bucket_ends
from streamgraph.streaming.jobs import DgimStreamJob

PARTIAL = "n_rows long, n_ones long, times array<long>, places array<long>, bits array<boolean>"
STATE = "rows long, ones long, ordinals array<long>, ends array<long>"
SKETCH = "rows long, ones long, sizes array<long>, ages array<long>"


def _newest(times: np.ndarray, places: np.ndarray, bits: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The last ``n`` rows by time and place, in that order."""
    order = np.lexsort((places, times))[-n:]
    return times[order], places[order], bits[order]


def partial_windows(rows: DataFrame, keys: Sequence[str], n: int, arrival: str = "line_no") -> DataFrame:
    """Counts and the last ``n`` rows of each key, for every Arrow batch of ``rows`` on its own.

    ``rows`` has ``timestamp``, ``arrival`` (a number that orders rows of equal time) and
    ``bit``. Rows without a time are left out; null keys are a key like any other.
    """
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.select(keys).to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            times, places, bits = (batch[c].to_numpy(zero_copy_only=False) for c in ("_time", "_place", "_bit"))
            order = np.argsort(group, kind="stable")
            parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
            kept = [_newest(times[p], places[p], bits[p], n) for p in parts]
            columns = [batch[k].take(pa.array([p[0] for p in parts], pa.int64())) for k in keys]
            columns += [pa.array([len(p) for p in parts], pa.int64()), pa.array([int(bits[p].sum()) for p in parts], pa.int64())]
            columns += [pa.array([k[i] for k in kept], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.int64(), pa.bool_()))]
            yield pa.record_batch(columns, [*keys, "n_rows", "n_ones", "times", "places", "bits"])

    typed = rows.filter(F.col("timestamp").isNotNull()).select(
        *keys,
        F.unix_micros("timestamp").alias("_time"),
        F.coalesce(F.col(arrival).cast("long"), F.lit(0)).alias("_place"),
        F.coalesce("bit", F.lit(False)).alias("_bit"),
    )
    return typed.mapInArrow(run, f"{_schema(rows, keys)}, {PARTIAL}")


def _schema(rows: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)


def advance(state: tuple | None, parts: Iterator[pd.DataFrame], n: int) -> tuple[tuple, tuple]:
    """A key's stored sketch and what is published of it, after the rows that ``parts`` sum up."""
    rows, ones, *known = state or (0, 0, [], [])
    window = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    for part in parts:
        rows, ones = rows + int(part.n_rows.sum()), ones + int(part.n_ones.sum())
        window = _newest(*(np.concatenate([old, *part[c]]) for old, c in zip(window, ("times", "places", "bits"), strict=True)), n)
    places = np.flatnonzero(window[2])
    ends = dict(zip(*known, strict=True))
    # The last one of the window is the last of all, and its last row likewise.
    ends.update(zip(range(ones - len(places) + 1, ones + 1), (rows - len(window[2]) + 1 + places).tolist(), strict=True))
    buckets = [(size, ordinal, ends[ordinal]) for size, ordinal in bucket_ends(ones) if ordinal in ends and rows - ends[ordinal] < n]
    sizes, ordinals, found = (list(column) for column in zip(*buckets, strict=True)) if buckets else ([], [], [])
    return (rows, ones, ordinals, found), (rows, ones, sizes, [rows - end for end in found])


class StateStoreDgimJob(DgimStreamJob):
    """The job of :class:`DgimStreamJob` with its sketches in the state store.

    Rows of a batch are ordered by time and then by ``line_no``. Late rows are kept.
    """

    output_mode = "update"

    def __init__(self, spark, root, keys=("channel",), n: int = 1000, k: int = 900, **kw):
        super().__init__(spark, root, keys, n, k, **kw)
        if not self.user_keys or self.late != "keep":
            raise ValueError("sketches in the state store need keys and late='keep'")

    def with_state(self, stream: DataFrame) -> DataFrame:
        keys, n = list(self.user_keys), self.n

        def update(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            stored, sketch = advance(state.get if state.exists else None, parts, n)
            state.update(stored)
            yield pd.DataFrame([(*key, *sketch)], columns=[*keys, "rows", "ones", "sizes", "ages"])

        grouped = partial_windows(stream, keys, n).groupBy(*keys)
        return grouped.applyInPandasWithState(update, f"{_schema(stream, keys)}, {SKETCH}", STATE, self.output_mode, GroupStateTimeout.NoTimeout)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Publish the sketches that the batch changed. They are read once, since reading them updates the state."""
        buckets = F.arrays_zip(F.col("sizes").alias("bucket_size"), F.col("ages").alias("age"))
        near = F.filter(buckets, lambda b: b["age"] < self.k)
        total = F.aggregate(near, F.lit(0).cast("long"), lambda so_far, b: so_far + b["bucket_size"])
        # Buckets are listed from the newest to the oldest.
        oldest = F.coalesce(F.try_element_at(near, F.lit(-1))["bucket_size"], F.lit(0))
        estimate = (total - F.floor(oldest / 2)).cast("long").alias("estimate")
        self._publish(batch_id, batch.select(*self.user_keys, "rows", "ones", estimate, F.inline_outer(buckets)))
