-- uses: valid_results
WITH oriented AS (
    SELECT *, (floor(age / 10) * 10)::INT AS age_decade,
           CASE WHEN lower_is_better THEN -raw_score ELSE raw_score END AS merit
    FROM valid_results WHERE age BETWEEN 0 AND 120
)
SELECT result_id, user_id, subtest_id, age_decade, raw_score,
       CASE WHEN min(merit) OVER peers < max(merit) OVER peers
            THEN 100 + 15 * (merit - avg(merit) OVER peers) / stddev_samp(merit) OVER peers
       END AS standard_score,
       100 * (rank() OVER (peers ORDER BY merit) - 1
              + count(*) OVER (PARTITION BY subtest_id, age_decade, merit) / 2)
           / count(*) OVER peers AS percentile_rank
FROM oriented
WINDOW peers AS (PARTITION BY subtest_id, age_decade)
