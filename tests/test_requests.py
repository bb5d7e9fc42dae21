"""Request bodies: parsing, missing features, routing and responses."""

from __future__ import annotations

import datetime as dt

import pytest
from tabflow.plans import table_jobs as jobs

NAMES = ["a", "b", "c"]
TS = dt.datetime(2024, 1, 1, 12, 0, 0)

# Made-up request bodies, one per routing rule and parsing corner.
BODIES = {
    1: ('{"a": 0, "b": 0, "c": 0}', True, 200, "ok", None),
    2: ('{"a": 1, "b": 2, "c": 3, "extra": 9}', True, 200, "ok", None),
    3: ('{}', True, 400, "missing_features", ["a", "b", "c"]),
    4: ('{}', False, 500, "model_not_loaded", None),
    5: ('{"a": 1, "c": 2}', True, 400, "missing_features", ["b"]),
    6: ('{"A": 1, "b": 2, "c": 3}', True, 400, "missing_features", ["a"]),
    7: ('{"a": "NaN", "b": 1, "c": 1}', True, 500, "scoring_failed", None),
    8: ('{"a": "Infinity", "b": 1, "c": 1}', True, 500, "scoring_failed", None),
    9: ('{"a": "1.5", "b": true, "c": false}', True, 200, "ok", None),
    10: ('{"a": null, "b": 1, "c": 1}', True, 422, "malformed_body", None),
    11: ('{"a": "x", "b": 1, "c": 1}', True, 422, "malformed_body", None),
    12: ('{"a": [1], "b": 1, "c": 1}', True, 422, "malformed_body", None),
    13: ('{"a": 1, "a": 2, "b": 1, "c": 1}', True, 422, "malformed_body", None),
    14: ('{"a": 1, "b": 1', True, 422, "malformed_body", None),
    15: ('[1, 2, 3]', True, 422, "malformed_body", None),
    16: ('', True, 422, "malformed_body", None),
    17: ('"a"', False, 422, "malformed_body", None),
    18: ('{"a": {"x": 1}, "b": 1, "c": 1}', True, 422, "malformed_body", None),
    19: ('{"a": 1e3, "b": -2.5E-1, "c": 7}', True, 200, "ok", None),
}


@pytest.fixture(scope="module")
def requests_df(spark):
    rows = [(rid, TS, "i-1", loaded, body) for rid, (body, loaded, *_rest) in BODIES.items()]
    # A repeated request id: the copy must not yield a second row.
    rows.append((1, TS, "i-1", True, BODIES[1][0]))
    return spark.createDataFrame(
        rows, "request_id BIGINT, ts TIMESTAMP, instance STRING, model_loaded BOOLEAN, "
              "payload STRING")


def test_route_requests_job_one_row_per_request(spark, odd_dir):
    routed = jobs.route_requests(spark, odd_dir)
    n_distinct = jobs.inference_requests(spark, odd_dir).select("request_id").distinct().count()
    assert routed.count() == n_distinct
    assert routed.select("request_id").distinct().count() == n_distinct
    statuses = {r.status for r in routed.select("status").distinct().collect()}
    assert statuses <= {200, 400, 422, 500}


def test_missing_features_job_lists_in_model_order(spark, odd_dir):
    names = jobs.model_feature_list(spark, odd_dir, "forest-tuned")
    position = {n: i for i, n in enumerate(names)}
    for r in jobs.missing_features(spark, odd_dir).collect():
        assert r.n_missing == len(r.missing)
        assert [position[n] for n in r.missing] == sorted(position[n] for n in r.missing)
