-- uses: split_lines, bound_fields
SELECT file_path, line_no,
       first(whole ORDER BY column_no) FILTER (lower(column_name) = 'user_id') AS user_id,
       first(number ORDER BY column_no) FILTER (lower(column_name) = 'age') AS age,
       first(text ORDER BY column_no) FILTER (lower(column_name) = 'gender') AS gender,
       first(number ORDER BY column_no) FILTER (lower(column_name) = 'education_level')
           AS education_level,
       first(text ORDER BY column_no) FILTER (lower(column_name) = 'country') AS country,
       first(number ORDER BY column_no) FILTER (lower(column_name) = 'raw_score') AS raw_score,
       first(number ORDER BY column_no) FILTER (lower(column_name) = 'grand_index') AS grand_index
FROM bound_fields JOIN split_lines USING (file_path, line_no)
WHERE line_text <> ''
GROUP BY ALL
