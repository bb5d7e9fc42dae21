-- Exact ROC AUC per run with ties counted half: null when one class is absent from the
-- scored rows, 0.0 when the run has no scored row.
WITH by_score AS (
    SELECT run_id, score,
           count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label <> 1) AS neg
    FROM holdout_scores WHERE score IS NOT NULL
    GROUP BY run_id, score
), running AS (
    SELECT run_id, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_below
    FROM by_score
), per_run AS (
    SELECT run_id, sum(pos) AS p, sum(neg) AS n,
           sum(pos * (neg_below + neg / 2.0)) AS area
    FROM running GROUP BY run_id
), runs AS (
    SELECT DISTINCT run_id FROM holdout_scores
)
SELECT r.run_id,
       CAST(coalesce(s.p + s.n, 0) AS BIGINT) AS n_scored,
       CASE WHEN s.run_id IS NULL THEN 0.0
            WHEN s.p = 0 OR s.n = 0 THEN NULL
            ELSE s.area / (s.p * s.n) END AS auc
FROM runs r LEFT JOIN per_run s USING (run_id)
