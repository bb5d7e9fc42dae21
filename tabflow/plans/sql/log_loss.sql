-- Mean -ln p of the true class over scored rows, p clipped to [eps, 1 - eps] with
-- eps the machine epsilon of a double.
SELECT run_id,
       CAST(count(score) AS BIGINT) AS n_scored,
       avg(CASE WHEN score IS NOT NULL THEN
               -ln(least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END,
                                  2.220446049250313e-16),
                         1 - 2.220446049250313e-16)) END) AS log_loss
FROM holdout_scores
GROUP BY run_id
