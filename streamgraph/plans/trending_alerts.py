"""Report which events enter or leave each feed's trending five, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.functions.text import utc_day
from streamgraph.plans.streams import EVENT_LOG_SCHEMA
from streamgraph.plans.text_streams import Deliveries
from streamgraph.session import fresh_folder
from streamgraph.sources.tables import read_table
from streamgraph.streaming.jobs import DecayStreamJob
from streamgraph.streaming.state import BatchTables


class TrendingChangesJob(DecayStreamJob):
    """Decaying weights per feed, with an alert for each event whose place among the heaviest changes.

    ``alerts`` grows by one table per batch, and can be queried by the name ``alerts_view``
    while the job runs. A batch that is run again writes the same alerts.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 5, alerts_view: str | None = None, **kw):
        super().__init__(spark, root, **kw)
        self.k, self.alerts_view = k, alerts_view
        self.trending = BatchTables(spark, f"{self.root}/trending")
        self.alerts = BatchTables(spark, f"{self.root}/alerts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        keys = list(self.user_keys)
        # Every key of the batch has a row here, also if none of its items is left.
        snapshot = self.snapshots.read(batch_id)
        now = snapshot.filter(F.col("rank") <= self.k).select(*keys, self.item)
        before = self.trending.read_before(batch_id)
        if before is None:
            before = now.limit(0)
        touched = snapshot.select(*keys).distinct()
        left = before.join(touched, keys, "left_semi").join(now, [*keys, self.item], "left_anti")
        entered = now.join(before, [*keys, self.item], "left_anti")
        changes = entered.withColumn("change", F.lit("entered")).unionByName(left.withColumn("change", F.lit("left")))
        newest = batch.agg(F.max("timestamp").alias("up_to"))
        self.alerts.write(batch_id, changes.join(F.broadcast(newest)))
        self.trending.write(batch_id, now.unionByName(before.join(touched, keys, "left_anti")))
        self.trending.drop_older_than(batch_id - 1)

    def _name_views(self) -> None:
        super()._name_views()
        if self.alerts_view:
            self.alerts.read_all().createOrReplaceTempView(self.alerts_view)


def daily_trending_changes(spark: SparkSession, folder: str, job_folder: str | None = None, alerts: str = "trending_alerts") -> DataFrame:
    """Stream the event log a day at a time, and report the events that enter or leave each feed's top five.

    All alerts so far can be queried as ``alerts``.
    """
    root = job_folder or fresh_folder(spark, "trending-changes")
    rows = read_table(spark, folder, "event_log").filter(F.col("timestamp").isNotNull())
    rows = rows.withColumn("batch", utc_day("timestamp").cast("string"))
    job = TrendingChangesJob(
        spark, root, keys=("stream_id",), item="event", order=("timestamp", "event_seq"), arrival="event_seq", alerts_view=alerts
    )
    Deliveries(spark, root, rows, read=lambda path: spark.readStream.schema(EVENT_LOG_SCHEMA).parquet(path)).feed(job)
    return spark.table(alerts).select("stream_id", utc_day("up_to").alias("day"), "event", "change")
