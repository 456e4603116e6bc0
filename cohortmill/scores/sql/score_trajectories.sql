-- uses: attempts
SELECT user_id, subtest_id, sitting_id, attempt_no, score,
       first_value(score) OVER series AS first_score,
       lag(score) OVER series AS previous_score,
       (epoch_us(attempted_at) - epoch_us(lag(attempted_at) OVER series)) / 86400e6 AS gap_days,
       CASE WHEN lower_is_better THEN min(score) OVER series ELSE max(score) OVER series END
           AS best_so_far
FROM attempts
WINDOW series AS (PARTITION BY user_id, subtest_id ORDER BY attempt_no)
