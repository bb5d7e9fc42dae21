-- Per-class f1 weighted by class support (0 where its denominator is 0), per run.
WITH classes AS (
    SELECT DISTINCT run_id, c FROM (
        SELECT run_id, label AS c FROM holdout_scores
        UNION ALL
        SELECT run_id, prediction AS c FROM holdout_scores)
), truth AS (
    SELECT run_id, label AS c, count(*) AS support,
           count(*) FILTER (WHERE prediction = label) AS tp
    FROM holdout_scores GROUP BY run_id, label
), predicted AS (
    SELECT run_id, prediction AS c, count(*) AS predicted
    FROM holdout_scores GROUP BY run_id, prediction
), per_class AS (
    SELECT k.run_id, coalesce(t.support, 0) AS support, coalesce(t.tp, 0) AS tp,
           coalesce(p.predicted, 0) AS predicted
    FROM classes k
    LEFT JOIN truth t USING (run_id, c)
    LEFT JOIN predicted p USING (run_id, c)
)
SELECT run_id,
       sum(support * (CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END)) / sum(support) AS f1_weighted
FROM per_class
GROUP BY run_id
