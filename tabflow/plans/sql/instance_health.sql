-- Readings of each instance's latest handled request by (ts, request_id).
WITH handled AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1 AND status <> 422
)
SELECT instance, ts AS last_ts,
       (epoch_us(ts) - epoch_us(started_at)) / 1e6 AS uptime_s,
       CAST(model_loaded AS INTEGER) AS model_loaded, cpu_percent, memory_percent
FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                   ORDER BY ts DESC, request_id DESC) AS r FROM handled)
WHERE r = 1
