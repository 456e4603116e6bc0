WITH in_effect AS (
    SELECT * FROM (
        SELECT DISTINCT * FROM battery_changes
        QUALIFY max(changed_at) OVER (PARTITION BY result_id ORDER BY change_id)
                <= TIMESTAMP '2024-12-01'
    )
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY change_id DESC) = 1
),
known AS (
    SELECT * FROM battery ANTI JOIN in_effect USING (result_id)
    WHERE received_at IS NULL OR received_at <= TIMESTAMP '2024-12-01'
    UNION ALL BY NAME
    SELECT * FROM in_effect WHERE op <> 'delete'
)
SELECT result_id, user_id, age, gender, education_level, country, raw_score, grand_index, change_id
FROM known
WHERE gender = 'f' AND age > 30 AND country = 'US' AND education_level > 6 AND raw_score > 300
