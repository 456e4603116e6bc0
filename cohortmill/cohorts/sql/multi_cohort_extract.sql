-- uses: cohort_members
SELECT m.cohort_name,
       TRY_CAST(trunc(m.education_level) AS INT) AS education_level,
       m.* EXCLUDE (cohort_name, education_level)
           REPLACE (
               CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender
           ),
       d.description AS degree_description
FROM cohort_members m
LEFT JOIN degrees d ON TRY_CAST(trunc(m.education_level) AS INT) = d.education_level
