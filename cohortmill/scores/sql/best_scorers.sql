-- uses: valid_results
WITH bests AS (
    SELECT subtest_id, country, user_id, lower_is_better,
           CASE WHEN lower_is_better THEN min(raw_score) ELSE max(raw_score) END AS best_score
    FROM valid_results WHERE user_id IS NOT NULL
    GROUP BY subtest_id, country, user_id, lower_is_better
)
SELECT subtest_id, country,
       row_number() OVER (
           PARTITION BY subtest_id, country
           ORDER BY CASE WHEN lower_is_better THEN best_score ELSE -best_score END, user_id
       )::INT AS place,
       user_id, best_score
FROM bests
QUALIFY place <= 10
