-- Alone flag: 1 when the family size is exactly one, else 0 (also when it is null).
SELECT passenger_id, sibsp + parch + 1 AS family_size,
       CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone
FROM voyagers
