"""Scoring prediction requests as they arrive.

The model and its ordered feature list are loaded once, on the driver, before the
query starts; every micro-batch reuses them.  Each request id is answered once:
the stream removes repeats with keyed state (no watermark, so a request that
arrives hours late is still scored, and a retry that arrives hours later still
counts as a repeat).  Each micro-batch is written to two sinks, responses
(status 200) and rejects (any other status), into folders named by the batch id.
A batch that is re-run after a failure overwrites its own folders, and the
checkpoint records which batches are done, so a restart neither loses nor
repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators import forest as fo
from tabflow.operators import requests as rq
from tabflow.plans.serving import RESPONSE_COLUMNS, score_requests

BATCH_COLUMN = "batch_id"


def _write_batch(out_dir: str, model: fo.Model, names: list[str], class_names: dict):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = score_requests(batch, model, names, class_names, deduplicate=False).persist()
        try:
            ok = F.col("status") == rq.OK_STATUS
            batch.where(ok).write.mode("overwrite").parquet(
                f"{out_dir}/responses/{BATCH_COLUMN}={batch_id}")
            batch.where(~ok).write.mode("overwrite").parquet(
                f"{out_dir}/rejects/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()
    return write


def start_scoring(requests: DataFrame, model: fo.Model, names: list[str],
                  class_names: dict, out_dir: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None
                  ) -> StreamingQuery:
    """Start the scoring query; responses and rejects land under ``out_dir``."""
    writer = (requests.dropDuplicates(["request_id"]).writeStream
              .foreachBatch(_write_batch(out_dir, model, names, class_names))
              .option("checkpointLocation", checkpoint)
              .queryName(f"score-requests-{abs(hash(out_dir)) % 10**8}"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Responses and rejects written so far, as one table of response columns."""
    parts = []
    for sink in ("responses", "rejects"):
        try:
            parts.append(spark.read.parquet(f"{out_dir}/{sink}").select(*RESPONSE_COLUMNS))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if not parts:
        raise FileNotFoundError(f"no scored requests under {out_dir}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
