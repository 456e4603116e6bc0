-- uses: valid_results
WITH months AS (
    SELECT subtest_id, date_trunc('month', taken_at)::DATE AS taken_month, list(raw_score) AS scores
    FROM valid_results WHERE taken_at IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.subtest_id, a.taken_month, len(a.scores) AS n_rows, len(b.scores) AS n_previous,
           list_avg(a.scores) AS mean_score, list_avg(b.scores) AS mean_previous,
           a.scores || b.scores AS scores
    FROM months a
    JOIN months b
      ON a.subtest_id = b.subtest_id AND a.taken_month = b.taken_month + INTERVAL 1 MONTH
),
steps AS (
    SELECT * EXCLUDE (scores), unnest(scores) AS score, generate_subscripts(scores, 1) AS place
    FROM compared
),
gaps AS (
    SELECT *, sum(CASE WHEN place <= n_rows THEN n_previous ELSE -n_rows END)
                  OVER (PARTITION BY subtest_id, taken_month ORDER BY score)
                  / n_rows / n_previous AS gap
    FROM steps
)
SELECT subtest_id, taken_month, n_rows, n_previous, mean_score, mean_previous,
       max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
