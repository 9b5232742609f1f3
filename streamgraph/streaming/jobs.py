"""Structured Streaming jobs that keep DGIM sketches and decaying weights across micro-batches.

Each job is ``readStream`` -> parse -> ``withWatermark`` -> ``writeStream.foreachBatch``.
The batch function runs the same distributed operators as the table jobs, so a large
micro-batch, or one hot stream, is spread over the cluster rather than one state
task. State lives in :class:`~streamgraph.streaming.state.BatchTables`: each batch
reads the newest state before its id and overwrites only its own, which makes a
replayed batch harmless. One snapshot per micro-batch is appended the same way, and
readers pick the newest snapshot by batch id.

Rows of a batch follow all rows of earlier batches; inside a batch they are ordered by
event time and a tiebreak. ``late='keep'`` counts rows behind the watermark as new
arrivals; ``late='drop'`` drops rows more than ``delay`` behind the largest event time
seen before them, including times stored by earlier batches and earlier runs.

With ``view`` the newest snapshot can be queried by that name in SQL while the job runs, and
with ``history`` the snapshots of all batches, each with its ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamgraph.operators import dgim
from streamgraph.operators.decay import decayed_counts, merge_decayed_counts, rank_within
from streamgraph.operators.sequence import late_flags, running_count, with_age, with_sequence
from streamgraph.session import partitions_for
from streamgraph.streaming.state import BatchTables

_ALL = "_stream"  # constant key that stands for "one stream" when a job has no keys


def _keys_or_constant(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, tuple[str, ...]]:
    if keys:
        return df, tuple(keys)
    return df.withColumn(_ALL, F.lit("all")), (_ALL,)


class StreamJob:
    """What all jobs share: marks of event time, snapshots, the checkpoint and the named views."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        order: Sequence[str],
        arrival: str | Sequence[str],
        late: str = "keep",
        delay: str = "1 hour",
        view: str | None = None,
        history: str | None = None,
    ):
        if late not in ("keep", "drop"):
            raise ValueError("late must be 'keep' or 'drop'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.user_keys = tuple(keys)
        self.order = tuple(order)
        self.arrival = arrival
        self.late, self.delay = late, delay
        self.view, self.history = view, history
        self.marks = BatchTables(spark, f"{self.root}/marks")
        self.snapshots = BatchTables(spark, f"{self.root}/snapshots")
        self.newest = BatchTables(spark, f"{self.root}/newest")
        self.checkpoint = f"{self.root}/checkpoint"

    def _flagged(self, rows: DataFrame, batch_id: int, pinned: list) -> DataFrame:
        """Timed rows of the batch, marked ``late`` if ``late='drop'``; stores the new mark."""
        timed = rows.filter(F.col("timestamp").isNotNull())
        previous = self.marks.read_before(batch_id)
        mark = None
        if previous is not None:
            # As a number, so that the time does not pass through the driver's own time zone.
            mark = previous.select(F.unix_micros("mark")).first()[0]
        mark = F.timestamp_micros(F.lit(mark).cast("long"))
        self.marks.write(batch_id, rows.agg(F.max("timestamp").alias("_m")).select(F.greatest("_m", mark).alias("mark")))
        if self.late == "keep":
            return timed.withColumn("late", F.lit(False))
        arrival = self.arrival
        if not isinstance(arrival, str):
            # Several columns, such as a file and a line in it: one number for their order.
            timed = with_sequence(timed, (), arrival, seq="_arrival", rows="_arrived", pinned=pinned).drop("_arrived")
            arrival = "_arrival"
        return late_flags(timed, arrival, "timestamp", self.delay, initial_mark=mark).drop("max_before", "_arrival")

    def _kept(self, rows: DataFrame, batch_id: int, pinned: list) -> DataFrame:
        """Timed rows of the batch, without late ones when ``late='drop'``."""
        return self._flagged(rows, batch_id, pinned).filter(~F.col("late")).drop("late")

    def _publish(self, batch_id: int, snapshot: DataFrame) -> None:
        """Append the batch's snapshot, and note for its keys that their newest one is here."""
        written = self.snapshots.write(batch_id, snapshot)
        if self.user_keys:
            keys = list(self.user_keys)
            here = written.select(*keys).distinct().withColumn("batch_id", F.lit(batch_id))
            before = self.newest.read_before(batch_id)
            self.newest.write(batch_id, here if before is None else here.unionByName(before.join(here, keys, "left_anti")))
            self.newest.drop_older_than(batch_id - 1)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        self._name_views()

    def _name_views(self) -> None:
        if self.view:
            self.latest().createOrReplaceTempView(self.view)
        if self.history:
            self.snapshots.read_all().createOrReplaceTempView(self.history)

    def start(
        self, stream: DataFrame, trigger: dict | None = None, query_name: str | None = None, event_time: str = "timestamp"
    ) -> StreamingQuery:
        """Start the query; ``trigger`` defaults to ``availableNow`` (process what is there, then stop)."""
        writer = (
            self.with_state(stream.withWatermark(event_time, self.delay))
            .writeStream.foreachBatch(self._step)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
        )
        if query_name:
            writer = writer.queryName(query_name)
        if self.snapshots.batches():
            self._name_views()  # of earlier runs, until this one has a batch
        return writer.start()

    def run(self, stream: DataFrame, event_time: str = "timestamp") -> None:
        """Process everything available now and wait for the query to finish."""
        query = self.start(stream, event_time=event_time)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def _numbered(self, batch: DataFrame) -> DataFrame:
        """Give rows of a plain text stream, which have no arrival number, one within their batch."""
        if not isinstance(self.arrival, str) or self.arrival in batch.columns:
            return batch
        return batch.withColumn(self.arrival, F.monotonically_increasing_id())

    @staticmethod
    def _held(rows: DataFrame, pinned: list) -> DataFrame:
        """Keep the parsed rows of a batch, which are read for its mark, its size and its order."""
        pinned.append(rows.persist())
        return rows

    def with_state(self, stream: DataFrame) -> DataFrame:
        """What happens to the stream before it is cut into batches; by default nothing."""
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def latest(self) -> DataFrame:
        """Rows of the newest snapshot of every key; only batches that hold one are read."""
        if not self.user_keys:
            return self.snapshots.read_all(self.snapshots.batches()[-1:])
        newest = self.newest.read(self.newest.batches()[-1])
        batches = [row.batch_id for row in newest.select("batch_id").distinct().collect()]
        return self.snapshots.read_all(sorted(batches)).join(newest, [*self.user_keys, "batch_id"], "left_semi")


class DgimStreamJob(StreamJob):
    """Keep a DGIM sketch of the last ``n`` rows per key and publish the ones among the last ``k``.

    State per key is ``rows, ones`` plus the bucket ends ``(ordinal, seq)`` still inside
    the window: at most two per bucket size, so it never grows with the stream.
    """

    def __init__(self, spark, root, keys=("channel",), n: int = 1000, k: int = 900, order=("timestamp", "line_no"), **kw):
        super().__init__(spark, root, keys, order, "line_no", **kw)
        if not 1 <= k <= n:
            raise ValueError("require 1 <= k <= n")
        self.n, self.k = n, k
        self.summary = BatchTables(spark, f"{self.root}/summary")
        self.ends = BatchTables(spark, f"{self.root}/ends")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pinned: list = []
        rows, keys = _keys_or_constant(self._numbered(batch), self.user_keys)
        columns = dict.fromkeys([*keys, *self.order, "line_no", "timestamp", "bit"])
        rows = self._kept(self._held(rows.select(*columns), pinned), batch_id, pinned)
        prev_summary = self.summary.read_before(batch_id)
        prev_ends = self.ends.read_before(batch_id)

        seqd = with_sequence(rows, keys, self.order, num_partitions=partitions_for(rows), pinned=pinned)
        counted = running_count(seqd, keys, "seq", "bit", "_local_ones")
        if prev_summary is not None:
            counted = counted.join(
                prev_summary.select(*keys, F.col("rows").alias("_r0"), F.col("ones").alias("_o0")), list(keys), "left"
            )
        else:
            counted = counted.withColumn("_r0", F.lit(0)).withColumn("_o0", F.lit(0))
        counted = counted.select(
            *keys,
            "bit",
            (F.coalesce("_r0", F.lit(0)) + F.col("seq")).alias("seq"),
            (F.coalesce("_o0", F.lit(0)) + F.col("_local_ones")).alias("ones_so_far"),
        ).persist()
        pinned.append(counted)
        touched = counted.groupBy(*keys).agg(F.max("seq").alias("rows"), F.max("ones_so_far").alias("ones"))
        if prev_summary is not None:
            untouched = prev_summary.join(touched, list(keys), "left_anti")
            summary = touched.unionByName(untouched.select(*keys, "rows", "ones"))
        else:
            summary = touched
        summary = self.summary.write(batch_id, summary)

        snaps = touched.select(*keys, F.col("rows").alias("as_of_seq"), F.col("ones").alias("m"))
        candidates = counted.filter("bit").select(*keys, F.col("ones_so_far").alias("ordinal"), F.col("seq").alias("_end"))
        if prev_ends is not None:
            candidates = candidates.unionByName(prev_ends.select(*keys, "ordinal", F.col("seq").alias("_end")))
        layout = dgim.bucket_layout(snaps)
        buckets = (
            layout.join(candidates, [*keys, "ordinal"])
            .withColumn("age", F.col("as_of_seq") - F.col("_end"))
            .filter(F.col("age") < self.n)
        )
        new_ends = buckets.select(*keys, "ordinal", F.col("_end").alias("seq"))
        if prev_ends is not None:
            new_ends = new_ends.unionByName(prev_ends.join(touched, list(keys), "left_anti").select(*keys, "ordinal", "seq"))
        self.ends.write(batch_id, new_ends)

        buckets = self.ends.read(batch_id).join(snaps, list(keys)).select(
            *keys, "as_of_seq", (F.col("as_of_seq") - F.col("seq")).alias("age"), "ordinal"
        ).join(layout.select(*keys, "as_of_seq", "ordinal", "bucket_size"), [*keys, "as_of_seq", "ordinal"])
        est = dgim.estimate(buckets, snaps, keys, self.k)
        snapshot = (
            snaps.join(est, [*keys, "as_of_seq"])
            .join(buckets.select(*keys, "bucket_size", "age"), list(keys), "left")
            .select(*keys, F.col("as_of_seq").alias("rows"), F.col("m").alias("ones"), "estimate", "bucket_size", "age")
        )
        if not self.user_keys:
            snapshot = snapshot.drop(_ALL)
        self._publish(batch_id, snapshot)
        for df in pinned:
            df.unpersist()
        for table in (self.summary, self.ends, self.marks):
            table.drop_older_than(batch_id - 1)

    def latest_estimates(self) -> DataFrame:
        """``keys, rows, estimate`` of the newest snapshot of every key."""
        return self.latest().select(*self.user_keys, "rows", "estimate").distinct()

    def latest_buckets(self) -> DataFrame:
        """``keys, age, bucket_size`` of the newest snapshot; an empty sketch gives no row."""
        return self.latest().filter(F.col("bucket_size").isNotNull()).select(*self.user_keys, "age", "bucket_size")


class DecayStreamJob(StreamJob):
    """Keep exponentially decaying weights per item (and key) and publish all survivors ranked.

    Each batch of ``B`` rows of a key ages that key's stored weights by ``(1-c)^B``, adds
    its own weights and drops those below ``threshold``; keys without rows in the batch
    keep their weights.
    """

    def __init__(
        self,
        spark,
        root,
        keys=(),
        item: str = "item",
        order=("timestamp", "line_no"),
        arrival: str | Sequence[str] = "line_no",
        c: float = 1e-6,
        threshold: float = 0.5,
        quarantine=None,
        **kw,
    ):
        super().__init__(spark, root, keys, order, arrival, **kw)
        self.item, self.c, self.threshold = item, c, threshold
        self.weights = BatchTables(spark, f"{self.root}/weights")
        self.quarantine = quarantine
        self.rejects = BatchTables(spark, f"{self.root}/quarantine")

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Turn a raw micro-batch into rows with ``timestamp``, the item and the order columns."""
        return batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pinned: list = []
        if self.quarantine is not None:
            self.rejects.write(batch_id, self.quarantine(batch))
        rows, keys = _keys_or_constant(self._numbered(self.prepare(batch)), self.user_keys)
        arrival = [self.arrival] if isinstance(self.arrival, str) else self.arrival
        cols = list(dict.fromkeys([*keys, *self.order, *arrival, self.item, "timestamp"]))
        rows = self._kept(self._held(rows.select(*cols), pinned), batch_id, pinned)
        seqd = with_age(with_sequence(rows, keys, self.order, num_partitions=partitions_for(rows), pinned=pinned))
        state = self.weights.read_before(batch_id)
        if state is None:
            merged = decayed_counts(seqd, keys, self.item, self.c, self.threshold)
        else:
            if _ALL in keys and _ALL not in state.columns:
                state = state.withColumn(_ALL, F.lit("all"))
            merged = merge_decayed_counts(state, seqd, keys, self.item, self.c, self.threshold)
        stored = self.weights.write(batch_id, merged.select(*keys, self.item, "weight"))
        ranked = rank_within(stored, keys, self.item, "weight").select(*keys, self.item, "weight", "rank")
        # A key whose items have all faded gets one row without an item, so that its newest
        # snapshot is this one and not an older one that still had items.
        faded = seqd.select(*keys).distinct().join(stored, list(keys), "left_anti")
        ranked = ranked.unionByName(faded, allowMissingColumns=True)
        if not self.user_keys:
            ranked = ranked.drop(_ALL)
        self._publish(batch_id, ranked)
        for df in pinned:
            df.unpersist()
        for table in (self.weights, self.marks):
            table.drop_older_than(batch_id - 1)

    def latest_ranked(self) -> DataFrame:
        """The surviving items of the newest snapshot of every key; a key without any gives no row."""
        return self.latest().filter(F.col("rank").isNotNull()).select(*self.user_keys, self.item, "weight", "rank")


def file_stream(spark: SparkSession, folder: str, table: str, schema, **options) -> DataFrame:
    """Stream the Parquet files of one table in ``folder`` as they appear.

    The table is a single file or a folder of part files. Spark refuses to stream a single
    file by its plain path but accepts a pattern that matches only it.
    """
    return spark.readStream.schema(schema).options(**options).parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
