SELECT DISTINCT * EXCLUDE (received_at, remark) FROM battery WHERE result_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (received_at, remark) FROM battery WHERE result_id IS NULL
