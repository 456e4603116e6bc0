SELECT taken_at::DATE AS taken_on, country, count(*) AS n_rows,
       count(*) FILTER (gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6
                        AND raw_score > 300) AS n_cohort,
       count(*) FILTER (received_at > taken_at + INTERVAL 24 HOUR) AS n_late,
       avg(grand_index) FILTER (isfinite(grand_index)) AS mean_index
FROM battery
GROUP BY ALL
