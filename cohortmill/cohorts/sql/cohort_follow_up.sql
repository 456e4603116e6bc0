-- uses: cohort
WITH entries AS (
    SELECT user_id, min(taken_at) AS entry, date_trunc('month', entry)::DATE AS entry_month
    FROM cohort
    WHERE user_id IS NOT NULL AND taken_at IS NOT NULL
    GROUP BY user_id
),
intakes AS (SELECT entry_month, count(*) AS n_entered FROM entries GROUP BY ALL)
SELECT entry_month, date_diff('month', entry, taken_at)::INT AS months_since, n_entered,
       count(DISTINCT user_id) AS n_active, count(*) AS n_rows,
       avg(grand_index) FILTER (isfinite(grand_index)) AS mean_index
FROM battery JOIN entries USING (user_id) JOIN intakes USING (entry_month)
WHERE taken_at >= entry
GROUP BY ALL
