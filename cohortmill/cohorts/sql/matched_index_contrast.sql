-- uses: matched_controls
WITH people AS (
    SELECT user_id, avg(grand_index) AS own_index
    FROM battery WHERE isfinite(grand_index) GROUP BY user_id
),
pairs AS (
    SELECT m.*, a.own_index AS case_index, a.own_index - b.own_index AS difference,
           difference - avg(difference) OVER (PARTITION BY education_level) AS residual
    FROM matched_controls m
    JOIN people a ON a.user_id = case_id
    JOIN people b ON b.user_id = control_id
),
controls AS (
    SELECT education_level, count(*) AS n_controls, max(cases) AS most_cases_per_control,
           sum(residual * residual) * n_controls / nullif(n_controls - 1, 0) AS squares
    FROM (SELECT education_level, count(*) AS cases, sum(residual) AS residual
          FROM pairs GROUP BY education_level, control_id)
    GROUP BY education_level
)
SELECT education_level, count(*) AS n_pairs, n_controls, most_cases_per_control,
       avg(abs(case_age - control_age)) AS mean_age_gap, avg(case_index) AS mean_case_index,
       avg(difference) AS mean_difference, sqrt(squares) / count(*) AS std_error
FROM pairs JOIN controls USING (education_level)
GROUP BY education_level, n_controls, most_cases_per_control, squares
