-- Successful predictions per instance and class name, each request once.
WITH distinct_requests AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1
)
SELECT instance, class_name, count(*) AS n
FROM distinct_requests
WHERE status = 200
GROUP BY instance, class_name
