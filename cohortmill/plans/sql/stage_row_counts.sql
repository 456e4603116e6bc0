-- uses: cohort, decoded_cohort
SELECT 'raw' AS stage, count(*) AS row_count FROM battery
UNION ALL SELECT 'lookup', count(*) FROM degrees
UNION ALL SELECT 'filtered', count(*) FROM cohort
UNION ALL SELECT unnest(['joined', 'read_back', 'published']), count(*) FROM decoded_cohort
