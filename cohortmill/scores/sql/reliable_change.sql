-- uses: attempts
WITH pairs AS (
    SELECT user_id, subtest_id, a.score AS first_score, b.score AS second_score,
           (epoch_us(b.attempted_at) - epoch_us(a.attempted_at)) / 86400e6 AS gap_days,
           avg(b.score) OVER subtest + (a.score - avg(a.score) OVER subtest) * coalesce(
               covar_pop(a.score, b.score) OVER subtest / nullif(var_pop(a.score) OVER subtest, 0),
               0
           ) AS expected_score,
           (b.score - expected_score) * CASE WHEN a.lower_is_better THEN -1 ELSE 1 END AS gain
    FROM attempts a JOIN attempts b USING (user_id, subtest_id)
    WHERE a.attempt_no = 1 AND b.attempt_no = 2
    WINDOW subtest AS (PARTITION BY subtest_id)
),
scatters AS (
    SELECT subtest_id, sqrt(sum(gain * gain) / (count(*) - 2)) AS scatter
    FROM pairs GROUP BY subtest_id HAVING count(*) > 2 AND avg(gain * gain) > 1e-9
)
SELECT pairs.* EXCLUDE (gain), gain / scatter AS change_z,
       CASE WHEN change_z > 1.645 THEN 'improved' WHEN change_z < -1.645 THEN 'declined'
            WHEN change_z IS NOT NULL THEN 'stable' END AS verdict
FROM pairs LEFT JOIN scatters USING (subtest_id)
