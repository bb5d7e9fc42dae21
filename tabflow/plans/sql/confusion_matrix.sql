-- Cells of true class x predicted class per run over the sorted union of the run's
-- classes, zero cells included; share_of_true is n over the rows of that true class.
WITH classes AS (
    SELECT DISTINCT run_id, c FROM (
        SELECT run_id, label AS c FROM holdout_scores
        UNION ALL
        SELECT run_id, prediction AS c FROM holdout_scores)
), grid AS (
    SELECT a.run_id, a.c AS true_class, b.c AS predicted_class
    FROM classes a JOIN classes b ON a.run_id = b.run_id
), cells AS (
    SELECT run_id, label AS true_class, prediction AS predicted_class, count(*) AS n
    FROM holdout_scores GROUP BY run_id, label, prediction
), support AS (
    SELECT run_id, label AS true_class, count(*) AS m
    FROM holdout_scores GROUP BY run_id, label
)
SELECT g.run_id, g.true_class, g.predicted_class,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(coalesce(c.n, 0) AS DOUBLE) / s.m AS share_of_true
FROM grid g
LEFT JOIN cells c USING (run_id, true_class, predicted_class)
LEFT JOIN support s USING (run_id, true_class)
