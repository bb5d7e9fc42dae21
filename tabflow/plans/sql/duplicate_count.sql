-- Rows, distinct rows (null equal to null, NaN equal to NaN) and their difference.
WITH t AS (SELECT count(*) AS n_rows FROM voyagers),
     d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM voyagers))
SELECT n_rows, distinct_rows, n_rows - distinct_rows AS duplicates FROM t, d
