SELECT result_id, user_id, age, gender, education_level, country, raw_score, grand_index,
       NULL::BIGINT AS change_id
FROM battery ANTI JOIN battery_changes USING (result_id)
UNION ALL
SELECT result_id, user_id, age, gender, education_level, country, raw_score, grand_index, change_id
FROM battery_changes
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
