SELECT * REPLACE (TRY_CAST(trunc(education_level) AS INT) AS education_level) FROM battery
