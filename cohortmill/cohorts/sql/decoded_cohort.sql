-- uses: cohort
SELECT TRY_CAST(trunc(c.education_level) AS INT) AS education_level,
       c.* EXCLUDE (education_level) REPLACE ('Female' AS gender),
       d.description AS degree_description
FROM cohort c
LEFT JOIN degrees d ON TRY_CAST(trunc(c.education_level) AS INT) = d.education_level
