-- uses: decoded_cohort
SELECT count(*) AS row_count FROM decoded_cohort
