-- uses: decoded_cohort
SELECT user_id, min(requested_at) AS first_requested_at,
       (SELECT count(*) FROM battery b WHERE b.user_id = w.user_id) AS results_removed,
       (SELECT count(*) FROM decoded_cohort c WHERE c.user_id = w.user_id) AS cohort_removed
FROM withdrawals w
GROUP BY user_id
