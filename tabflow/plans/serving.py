"""Scoring prediction requests in bulk, and turning outcomes into a serving log.

Each distinct request is parsed, validated and routed to a status; requests with
status 200 get the model's class, class name and confidence.  The same function
serves a table and each micro-batch of a stream.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators import forest as fo
from tabflow.operators import requests as rq
from tabflow.session import new_output_dir

RESPONSE_COLUMNS = ["request_id", "ts", "instance", "status", "reason", "prediction",
                    "class_name", "confidence", "feature_count"]


def score_routed(routed: DataFrame, model: fo.Model, names: list[str],
                 class_names: dict) -> DataFrame:
    """Answer routed requests: model outputs for status 200, NULL for the rest."""
    inputs = fo.input_columns(model)
    values = rq.aligned_values(names)
    ok = F.col("status") == rq.OK_STATUS
    # Scoring reads its rows twice: save them, so that each body is parsed once.
    spark = routed.sparkSession
    saved = new_output_dir(spark, "routed-requests")
    routed.select("request_id", "ts", "instance", "status", "reason", "n_keys", "model_loaded", *[
        F.when(ok, values[i]).alias(c) for i, c in enumerate(inputs)]).write.parquet(saved)
    scored = fo.score(model, spark.read.parquet(saved), inputs)
    resp = rq.prediction_response(F.col("probability"), class_names)
    return scored.select(
        "request_id", "ts", "instance", "status", "reason",
        F.when(ok, resp["prediction"]).alias("prediction"),
        F.when(ok, resp["class_name"]).alias("class_name"),
        F.when(ok, resp["confidence"]).alias("confidence"),
        F.col("n_keys").alias("feature_count"), "model_loaded")


def score_requests(requests: DataFrame, model: fo.Model, names: list[str],
                   class_names: dict, deduplicate: bool = True) -> DataFrame:
    """One response row per distinct request_id (see ``RESPONSE_COLUMNS``)."""
    reqs = requests.dropDuplicates(["request_id"]) if deduplicate else requests
    parsed = rq.parse_payloads(reqs)
    routed = rq.route(rq.missing_features(parsed, names), names)
    return score_routed(routed, model, names, class_names).select(*RESPONSE_COLUMNS)


def outcome_log(requests: DataFrame, model: fo.Model, names: list[str],
                class_names: dict) -> DataFrame:
    """Serving-log rows from scored requests; feature_count is kept for successes only."""
    reqs = requests.dropDuplicates(["request_id"])
    parsed = rq.parse_payloads(reqs)
    routed = rq.route(rq.missing_features(parsed, names), names)
    scored = score_routed(routed, model, names, class_names)
    ok = F.col("status") == rq.OK_STATUS
    return scored.select("request_id", "ts", "instance", "model_loaded", "status",
                         "class_name", "confidence",
                         F.when(ok, F.col("feature_count")).cast("int").alias("feature_count"))


def host_readings() -> tuple[float, float]:
    """CPU and memory use of this machine in percent, by load average and free pages."""
    free = os.sysconf("SC_AVPHYS_PAGES") / os.sysconf("SC_PHYS_PAGES")
    return min(100.0, 100 * os.getloadavg()[0] / os.cpu_count()), 100 * (1 - free)


def append_outcomes(requests: DataFrame, model: fo.Model, names: list[str],
                    class_names: dict, path: str) -> DataFrame:
    """Score requests and append them to the serving log at ``path``; returns the new rows.

    Requests are scored in bulk, so each one's latency is its share of the time the batch
    took.  ``started_at`` lies before each request by as long as this session had run.  The
    readings are those of the machine that runs the job, at the batch's end.  Each batch has a
    partition of its own, so its rows are found without reading the rest of the log.
    """
    spark, started = requests.sparkSession, time.time()
    scored = new_output_dir(spark, "scored-outcomes")
    outcome_log(requests, model, names, class_names).write.parquet(scored)
    scored = spark.read.parquet(scored)
    latency = (time.time() - started) / max(scored.count(), 1)
    cpu, memory = host_readings()
    uptime, batch = time.time() - spark.sparkContext.startTime / 1000, f"run-{uuid.uuid4().hex}"
    rows = scored.withColumns({
        "started_at": F.timestamp_micros(F.unix_micros("ts") - int(uptime * 1e6)),
        "latency_s": F.lit(latency), "cpu_percent": F.lit(cpu), "memory_percent": F.lit(memory)})
    rows.write.parquet(f"{path}/batch={batch}")
    return spark.read.schema(rows.schema).parquet(f"{path}/batch={batch}")
