-- uses: valid_results
SELECT subtest_id, (floor(age / 10) * 10)::INT AS age_decade, gender, count(*) AS n_rows,
       avg(raw_score) AS mean_score, stddev_samp(raw_score) AS sd_score,
       quantile_cont(raw_score, 0.05) AS p05, quantile_cont(raw_score, 0.25) AS p25,
       quantile_cont(raw_score, 0.5) AS p50, quantile_cont(raw_score, 0.75) AS p75,
       quantile_cont(raw_score, 0.95) AS p95
FROM valid_results
WHERE age BETWEEN 0 AND 120
GROUP BY ALL
