-- Missing values (null or NaN) per column, ranked by count then column position.
WITH counts(column_name, position, missing) AS (
    SELECT 'passenger_id', 1, count(*) FILTER (WHERE passenger_id IS NULL) FROM voyagers
    UNION ALL SELECT 'survived', 2, count(*) FILTER (WHERE survived IS NULL) FROM voyagers
    UNION ALL SELECT 'pclass', 3, count(*) FILTER (WHERE pclass IS NULL) FROM voyagers
    UNION ALL SELECT 'name', 4, count(*) FILTER (WHERE name IS NULL) FROM voyagers
    UNION ALL SELECT 'sex', 5, count(*) FILTER (WHERE sex IS NULL) FROM voyagers
    UNION ALL SELECT 'age', 6, count(*) FILTER (WHERE age IS NULL OR isnan(age)) FROM voyagers
    UNION ALL SELECT 'sibsp', 7, count(*) FILTER (WHERE sibsp IS NULL) FROM voyagers
    UNION ALL SELECT 'parch', 8, count(*) FILTER (WHERE parch IS NULL) FROM voyagers
    UNION ALL SELECT 'ticket', 9, count(*) FILTER (WHERE ticket IS NULL) FROM voyagers
    UNION ALL SELECT 'fare', 10, count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) FROM voyagers
    UNION ALL SELECT 'cabin', 11, count(*) FILTER (WHERE cabin IS NULL) FROM voyagers
    UNION ALL SELECT 'embarked', 12, count(*) FILTER (WHERE embarked IS NULL) FROM voyagers
)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS order_no
FROM counts
