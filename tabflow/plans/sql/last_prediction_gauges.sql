-- Latest successful request per instance by (ts, request_id): its ts and feature
-- count, and the confidence of the latest success that has one.
WITH ok AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS k
                   FROM request_log) WHERE k = 1 AND status = 200
), latest AS (
    SELECT instance, ts AS last_ts, CAST(feature_count AS INTEGER) AS last_feature_count
    FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                       ORDER BY ts DESC, request_id DESC) AS r FROM ok)
    WHERE r = 1
), latest_confidence AS (
    SELECT instance, confidence AS last_confidence
    FROM (SELECT *, row_number() OVER (PARTITION BY instance
                                       ORDER BY ts DESC, request_id DESC) AS r
          FROM ok WHERE confidence IS NOT NULL)
    WHERE r = 1
)
SELECT l.instance, l.last_ts, c.last_confidence, l.last_feature_count
FROM latest l LEFT JOIN latest_confidence c USING (instance)
