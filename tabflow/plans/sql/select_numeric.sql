-- The numeric columns in table order, NaN read as null.
SELECT passenger_id, survived, pclass,
       CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch,
       CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare
FROM voyagers
