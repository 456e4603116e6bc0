WITH measured AS (
    SELECT name, value::VARCHAR AS identity, value::DOUBLE AS size
    FROM (UNPIVOT battery ON user_id, result_id, sitting_id, subtest_id)
    UNION ALL
    SELECT name, CASE WHEN isnan(value) THEN 'nan' WHEN value = 0 THEN '0' ELSE value::VARCHAR END,
           value
    FROM (UNPIVOT battery ON age, education_level, raw_score, grand_index)
    UNION ALL
    SELECT name, value, length(value) FROM (UNPIVOT battery ON gender, country, remark)
    UNION ALL
    SELECT name, value::VARCHAR, epoch(value) FROM (UNPIVOT battery ON taken_at, received_at)
)
SELECT column_name, (SELECT count(*) FROM battery) AS n_rows,
       (SELECT count(*) FROM battery) - count(identity) AS n_null,
       count(*) FILTER (NOT isfinite(size)) AS n_nonfinite, count(DISTINCT identity) AS n_distinct,
       min(size) FILTER (isfinite(size)) AS min_value,
       max(size) FILTER (isfinite(size)) AS max_value
FROM (DESCRIBE battery) LEFT JOIN measured ON column_name = name
GROUP BY column_name
