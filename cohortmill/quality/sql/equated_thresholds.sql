-- uses: valid_results
WITH ranked AS (
    SELECT subtest_id, date_trunc('month', taken_at)::DATE AS taken_month, raw_score,
           count(*) FILTER (raw_score <= 300) OVER subtest / count(*) OVER subtest AS failing_share,
           cume_dist() OVER (PARTITION BY subtest_id, taken_month ORDER BY raw_score) AS share_up_to
    FROM valid_results WHERE taken_at IS NOT NULL
    WINDOW subtest AS (PARTITION BY subtest_id)
),
equated AS (
    SELECT *, min(raw_score) FILTER (share_up_to >= failing_share)
                  OVER (PARTITION BY subtest_id, taken_month) AS equated_threshold
    FROM ranked WHERE failing_share > 0 AND failing_share < 1
)
SELECT subtest_id, taken_month, count(*) AS n_rows,
       count(*) FILTER (raw_score > 300) AS n_above_fixed, equated_threshold,
       count(*) FILTER (raw_score > equated_threshold) AS n_above_equated
FROM equated GROUP BY subtest_id, taken_month, equated_threshold
