WITH effective AS (
    SELECT *, max(changed_at) OVER (PARTITION BY result_id ORDER BY change_id) AS valid_from
    FROM (SELECT DISTINCT * FROM battery_changes)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY result_id ORDER BY change_id) AS valid_to
    FROM effective
)
SELECT change_id, result_id,
       row_number() OVER (PARTITION BY result_id ORDER BY change_id)::INT AS version_no,
       user_id, age, gender, education_level, country, raw_score, grand_index,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE op <> 'delete'
