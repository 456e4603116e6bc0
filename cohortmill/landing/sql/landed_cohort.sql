-- uses: landed_results
SELECT TRY_CAST(trunc(r.education_level) AS INT) AS education_level, user_id, age,
       'Female' AS gender, country, raw_score, grand_index, description AS degree_description,
       file_path, line_no
FROM landed_results r
LEFT JOIN degrees d ON TRY_CAST(trunc(r.education_level) AS INT) = d.education_level
WHERE r.gender = 'f' AND age > 30 AND country = 'US' AND r.education_level > 6 AND raw_score > 300
