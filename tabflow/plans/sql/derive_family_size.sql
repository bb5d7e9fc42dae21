-- Family size: siblings and spouses plus parents and children plus one.
SELECT passenger_id, sibsp, parch, sibsp + parch + 1 AS family_size FROM voyagers
