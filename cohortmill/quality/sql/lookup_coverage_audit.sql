WITH occurrences AS (
    SELECT TRY_CAST(trunc(education_level) AS INT) AS code, true AS is_fact,
           education_level <> code AS is_fractional, NULL AS description
    FROM battery
    UNION ALL
    SELECT education_level, false, false, description FROM degrees
)
SELECT code, count(*) FILTER (is_fact) AS fact_rows, count(*) FILTER (NOT is_fact) AS lookup_rows,
       count(*) FILTER (is_fractional) AS fractional_rows,
       fact_rows * CASE WHEN code IS NULL THEN 1 ELSE greatest(lookup_rows, 1) END AS joined_rows,
       CASE WHEN code IS NULL THEN 'no_code' WHEN fact_rows = 0 THEN 'unused'
            WHEN lookup_rows = 0 THEN 'unmatched' WHEN lookup_rows > 1 THEN 'ambiguous'
            WHEN count(description) = 0 THEN 'unlabelled' ELSE 'ok' END AS status
FROM occurrences
GROUP BY code
