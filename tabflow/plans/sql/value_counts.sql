-- Count and share of each non-null label value, repeats included.
SELECT survived, count(*) AS n,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM voyagers
WHERE survived IS NOT NULL
GROUP BY survived
