-- uses: valid_results
SELECT sitting_id, subtest_id, skill_area, is_core, lower_is_better, avg(raw_score) AS score
FROM valid_results
WHERE sitting_id IS NOT NULL
GROUP BY ALL
