-- Per-instance counters over distinct requests, status 422 left out.
WITH handled AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1 AND status <> 422
)
SELECT instance,
       count(*) AS requests,
       count(*) FILTER (WHERE status IN (400, 500)) AS errors,
       count(*) FILTER (WHERE status = 400) AS invalid,
       count(*) FILTER (WHERE status = 200) AS predictions
FROM handled
GROUP BY instance
