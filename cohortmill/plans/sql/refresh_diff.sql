-- uses: cohort
SELECT user_id, age, gender, education_level, country, raw_score, grand_index,
       count(*) FILTER (received_at < TIMESTAMP '2024-12-01') AS n_old,
       count(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM withdrawals))
           AS n_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'recounted' END
           AS change_kind
FROM cohort
GROUP BY user_id, age, gender, education_level, country, raw_score, grand_index
HAVING n_old <> n_new
