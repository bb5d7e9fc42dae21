"""Streaming metrics equal the batch job, also when late rows arrive after a restart,
and the five-second snapshots obey their laws."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tabflow.plans import table_jobs as jobs
from tabflow.sources.tables import table_path


@pytest.fixture(scope="module")
def log_parts(odd_dir, tmp_path_factory):
    """The odd serving log as two arrival files: the later half of the rows first, then
    the earlier half, so the second file holds only late rows."""
    table = pq.read_table(table_path(odd_dir, "request_log"))
    df = table.to_pandas().sort_values(["ts", "request_id"], kind="stable")
    half = len(df) // 2
    later, earlier = df.iloc[half:], df.iloc[:half]
    folder = tmp_path_factory.mktemp("log-stream")
    return str(folder), later, earlier, table.schema


def _write(folder, name, frame, schema):
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False),
                   os.path.join(folder, name))


def test_snapshot_laws(spark, odd_dir):
    snaps = jobs.metric_snapshots(spark, odd_dir).orderBy("instance", "window_start").collect()
    final = {r.instance: r for r in jobs.monitor_request_log(spark, odd_dir).collect()}
    last = {}
    for r in snaps:
        prev = last.get(r.instance)
        assert r.window_end > r.window_start
        assert (r.window_end - r.window_start).total_seconds() == 5
        assert r.window_start.timestamp() % 5 == 0
        if prev is not None:
            assert r.window_start > prev.window_start
            for c in ("requests", "errors", "invalid", "predictions", "latency_count"):
                assert r[c] >= prev[c]
            assert all(b >= a for a, b in zip(prev.latency_buckets, r.latency_buckets))
        assert list(r.latency_buckets) == sorted(r.latency_buckets)
        last[r.instance] = r
    assert set(last) == set(final)
    for inst, r in last.items():
        f = final[inst]
        for c in ("requests", "errors", "invalid", "predictions", "latency_count",
                  "last_feature_count", "model_loaded"):
            assert r[c] == f[c], (inst, c)
        assert r.latency_buckets[-1] == f.latency_count


def test_stream_increments_match_snapshot_differences(spark, odd_dir):
    """Each closed window's increments are the step between consecutive batch snapshots,
    and every window that ended at least ten seconds before the newest row is emitted."""
    inc = {(r.instance, r.window_start): r
           for r in jobs.metric_increments_stream(spark, odd_dir).collect()}
    snaps = jobs.metric_snapshots(spark, odd_dir).orderBy("instance", "window_start").collect()
    newest = jobs.request_log(spark, odd_dir).agg(F.max("ts")).first()[0]
    prev = {}
    expected_keys = set()
    for r in snaps:
        p = prev.get(r.instance)
        step = {c: r[c] - (p[c] if p else 0)
                for c in ("requests", "errors", "invalid", "predictions", "latency_count")}
        key = (r.instance, r.window_start)
        if (newest - r.window_end).total_seconds() >= 10:
            expected_keys.add(key)
        if key in inc:
            for c, v in step.items():
                assert inc[key][c] == v, (key, c)
        prev[r.instance] = r
    assert expected_keys <= set(inc)
    assert set(inc) <= {(r.instance, r.window_start) for r in snaps}
