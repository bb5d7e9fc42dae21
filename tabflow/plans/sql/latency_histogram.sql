-- Cumulative latency buckets per instance with the default bounds (the last is
-- +Infinity), plus the count and sum of latencies; status 422 left out.
WITH handled AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1 AND status <> 422
), bounds(le) AS (
    VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0),
           (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE)
), totals AS (
    SELECT instance, count(*) AS latency_count, sum(latency_s) AS latency_sum
    FROM handled GROUP BY instance
)
SELECT t.instance, CAST(b.le AS DOUBLE) AS le,
       CAST((SELECT count(*) FROM handled h
             WHERE h.instance = t.instance AND h.latency_s <= b.le) AS BIGINT) AS cumulative,
       t.latency_count, t.latency_sum
FROM totals t CROSS JOIN bounds b
