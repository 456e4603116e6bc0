-- uses: decoded_cohort
SELECT DISTINCT gender, country, degree_description FROM decoded_cohort
