-- uses: coded_results
SELECT gender, country,
       CASE WHEN age BETWEEN 0 AND 120 THEN (floor(age / 10) * 10)::INT END AS age_decade,
       education_level, subtest_id, raw_score, grand_index,
       count(DISTINCT user_id) OVER (PARTITION BY gender, country, age_decade, education_level)
           AS group_size
FROM coded_results
WHERE user_id IS NOT NULL
QUALIFY group_size >= 5
