-- uses: valid_results
SELECT user_id, subtest_id, sitting_id, lower_is_better, avg(raw_score) AS score,
       min(taken_at) AS attempted_at,
       row_number() OVER (PARTITION BY user_id, subtest_id ORDER BY attempted_at, sitting_id)
           AS attempt_no
FROM valid_results
WHERE user_id IS NOT NULL AND sitting_id IS NOT NULL AND taken_at IS NOT NULL
GROUP BY user_id, subtest_id, sitting_id, lower_is_better
