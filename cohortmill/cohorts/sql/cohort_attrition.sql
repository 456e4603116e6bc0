WITH judged AS (
    SELECT user_id,
           [gender IS NULL, age IS NULL, country IS NULL, education_level IS NULL,
            raw_score IS NULL] AS missing,
           list_transform([gender = 'f', age > 30, country = 'US', education_level > 6,
                           raw_score > 300], lambda p: coalesce(p, false)::INT) AS passed
    FROM battery
),
steps(step_no, criterion) AS (
    VALUES (1, 'gender'), (2, 'age'), (3, 'country'), (4, 'education_level'), (5, 'raw_score')
),
flow AS (
    SELECT *, coalesce(list_position(passed, 0), len(passed) + 1) AS first_failure
    FROM steps LEFT JOIN judged ON true
)
SELECT step_no, criterion,
       count(*) FILTER (first_failure >= step_no) AS rows_in,
       count(*) FILTER (first_failure > step_no) AS rows_out,
       count(*) FILTER (first_failure >= step_no AND missing[step_no]) AS dropped_null,
       count(DISTINCT user_id) FILTER (first_failure > step_no) AS participants_out,
       count(*) FILTER (first_failure = step_no AND list_sum(passed) = 4) AS sole_failures
FROM flow
GROUP BY ALL
