-- uses: sitting_scores
WITH standardised AS (
    SELECT *, 100 + 15 * (CASE WHEN lower_is_better THEN -1 ELSE 1 END)
                  * (score - avg(score) OVER subtest) / stddev_samp(score) OVER subtest AS standard
    FROM sitting_scores
    WINDOW subtest AS (PARTITION BY subtest_id)
    QUALIFY min(score) OVER subtest < max(score) OVER subtest
)
SELECT sitting_id, count(*) AS n_subtests, avg(standard) AS overall,
       avg(standard) FILTER (skill_area = 'memory') AS memory_score,
       avg(standard) FILTER (skill_area = 'speed') AS speed_score,
       avg(standard) FILTER (skill_area = 'reasoning') AS reasoning_score,
       avg(standard) FILTER (skill_area = 'attention') AS attention_score,
       avg(standard) FILTER (skill_area = 'language') AS language_score,
       avg(standard) FILTER (skill_area = 'spatial') AS spatial_score
FROM standardised
GROUP BY ALL
