-- uses: decoded_cohort
SELECT user_id, age, gender, degree_description, country, raw_score, grand_index FROM decoded_cohort
