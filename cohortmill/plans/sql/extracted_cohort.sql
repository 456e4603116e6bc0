-- uses: decoded_cohort
SELECT * REPLACE (
    nullif(remark, '') AS remark, nullif(degree_description, '') AS degree_description
)
FROM decoded_cohort
