-- uses: decoded_cohort
SELECT degree_description, count(*) AS n_rows FROM decoded_cohort GROUP BY ALL
