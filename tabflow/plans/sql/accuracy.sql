-- Rows, correct rows and their share per run.
SELECT run_id, count(*) AS n,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
FROM holdout_scores
GROUP BY run_id
