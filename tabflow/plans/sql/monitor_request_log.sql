-- All twelve serving metrics per instance over distinct requests, status 422 left out.
WITH handled AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1 AND status <> 422
), sums AS (
    SELECT instance,
           count(*) AS requests,
           count(*) FILTER (WHERE status IN (400, 500)) AS errors,
           count(*) FILTER (WHERE status = 400) AS invalid,
           count(*) FILTER (WHERE status = 200) AS predictions,
           count(*) FILTER (WHERE status = 200 AND class_name = 'survived')
               AS predicted_survived,
           count(*) FILTER (WHERE status = 200 AND class_name = 'not_survived')
               AS predicted_not_survived,
           count(*) AS latency_count,
           sum(latency_s) AS latency_sum
    FROM handled GROUP BY instance
), last_ok AS (
    SELECT instance, CAST(feature_count AS INTEGER) AS last_feature_count
    FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                       ORDER BY ts DESC, request_id DESC) AS r
          FROM handled WHERE status = 200) WHERE r = 1
), last_confidence AS (
    SELECT instance, confidence AS last_confidence
    FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                       ORDER BY ts DESC, request_id DESC) AS r
          FROM handled WHERE status = 200 AND confidence IS NOT NULL) WHERE r = 1
), last_any AS (
    SELECT instance, (epoch_us(ts) - epoch_us(started_at)) / 1e6 AS uptime_s,
           CAST(model_loaded AS INTEGER) AS model_loaded, cpu_percent, memory_percent
    FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                       ORDER BY ts DESC, request_id DESC) AS r
          FROM handled) WHERE r = 1
)
SELECT s.instance, s.requests, s.errors, s.invalid, s.predictions, s.predicted_survived,
       s.predicted_not_survived, s.latency_count, s.latency_sum, c.last_confidence,
       o.last_feature_count, a.uptime_s, a.model_loaded, a.cpu_percent, a.memory_percent
FROM sums s
LEFT JOIN last_ok o USING (instance)
LEFT JOIN last_confidence c USING (instance)
LEFT JOIN last_any a USING (instance)
