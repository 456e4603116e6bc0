-- uses: coded_results
SELECT grouping(gender, country, education_level)::INT AS totalled,
       gender, country, education_level,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_participants,
       avg(grand_index) FILTER (isfinite(grand_index)) AS mean_index
FROM (
    SELECT * REPLACE (
        CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE gender END AS gender
    )
    FROM coded_results
)
GROUP BY CUBE (gender, country, education_level)
HAVING count(*) > 0
