-- uses: coded_results
SELECT r.education_level, r.* EXCLUDE (education_level), d.description
FROM coded_results r
LEFT JOIN degrees d ON r.education_level = d.education_level
