-- uses: decoded_cohort
SELECT education_level, degree_description, subtest_id,
       count(*) AS n_rows,
       count(DISTINCT user_id) AS n_participants,
       avg(raw_score) FILTER (isfinite(raw_score)) AS mean_score,
       stddev_samp(raw_score) FILTER (isfinite(raw_score)) AS sd_score,
       median(raw_score) FILTER (isfinite(raw_score)) AS median_score,
       avg(age) FILTER (isfinite(age)) AS mean_age,
       avg(grand_index) FILTER (isfinite(grand_index)) AS mean_index
FROM decoded_cohort
GROUP BY ALL
