-- uses: decoded_cohort
SELECT 'cohort' AS table_name, count(*) AS row_count FROM decoded_cohort
