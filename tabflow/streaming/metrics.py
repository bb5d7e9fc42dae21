"""Serving metrics kept current from a stream of request-log rows.

``start_metric_stream`` keeps the twelve per-instance metrics of
``tabflow.operators.monitor`` up to date.  Repeats are removed by request id with
keyed state and status 422 rows are ignored, exactly as in the batch job; the
aggregates are sums and ``max_by`` over event time, so totals do not depend on
arrival order and gauges take the latest ``ts``, not the latest arrival.  The
result has one row per instance, so the query runs in complete mode and each
micro-batch writes a full snapshot into a folder named by its batch id; the
newest folder is the current state.  State and progress live in the checkpoint,
so a restart resumes where the last committed batch ended.

``start_metric_increments`` emits, per instance and five-second window, the
increments of the counters and latency buckets once the window has closed under a
ten-second watermark.  Rows later than the watermark are dropped by design, as a
scraper that has already read a window never sees them; the running totals above
are the view that counts every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators import monitor

BATCH_COLUMN = "batch_id"


def metric_state(log: DataFrame) -> DataFrame:
    """The per-instance metrics of a log stream (or table)."""
    return monitor.summarize(monitor.handled_requests(log))


def _write_snapshot(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/snapshots/{BATCH_COLUMN}={batch_id}")
    return write


def start_metric_stream(log: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    writer = (metric_state(log).writeStream.outputMode("complete")
              .foreachBatch(_write_snapshot(out_dir))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by ``start_metric_stream``."""
    snaps = spark.read.parquet(f"{out_dir}/snapshots")
    latest = snaps.agg(F.max(BATCH_COLUMN)).first()[0]
    return snaps.where(F.col(BATCH_COLUMN) == latest).select(*monitor.MONITOR_COLUMNS)


def metric_increments(log: DataFrame, every: str = "5 seconds",
                      watermark: str = "10 seconds") -> DataFrame:
    """Per-instance increments of each closed window of ``every``."""
    handled = (log.withWatermark("ts", watermark)
               .dropDuplicatesWithinWatermark(["request_id"])
               .where(F.col("status") != monitor.MALFORMED))
    windowed = handled.groupBy("instance", F.window("ts", every).alias("w")).agg(
        *monitor.counter_aggs(), *monitor.class_aggs(), *monitor.latency_aggs(),
        *monitor.bucket_aggs())
    n = len(monitor.LATENCY_BOUNDS)
    return windowed.select(
        "instance", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "requests", "errors", "invalid", "predictions", "predicted_survived",
        "predicted_not_survived", "latency_count", "latency_sum",
        F.array(*[F.col(f"le_{i}") for i in range(n)]).alias("latency_buckets"))


def start_metric_increments(log: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Append closed windows to a Parquet sink (exactly once through the checkpoint)."""
    writer = (metric_increments(log).writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/increments")
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
