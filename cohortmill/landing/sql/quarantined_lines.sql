-- uses: split_lines, bound_fields
WITH bad_numbers AS (
    SELECT DISTINCT file_path, line_no, true AS has_bad_number
    FROM bound_fields
    WHERE text IS NOT NULL
      AND (lower(column_name) = 'user_id' AND whole IS NULL
           OR lower(column_name) IN ('age', 'education_level', 'raw_score', 'grand_index')
              AND number IS NULL)
)
SELECT l.file_path, l.line_no,
       CASE WHEN l.line_text = '' THEN 'blank'
            WHEN l.line_text = h.line_text THEN 'repeated_header'
            WHEN NOT regexp_full_match(',' || l.line_text, '(,("([^"]|"")*"|[^",]*))*')
                THEN 'bad_quotes'
            WHEN len(l.fields) <> len(h.fields) THEN 'field_count'
            WHEN has_bad_number THEN 'bad_number' END AS reason,
       l.line_text
FROM split_lines l
JOIN split_lines h ON l.file_path = h.file_path AND h.is_header AND NOT l.is_header
LEFT JOIN bad_numbers b ON l.file_path = b.file_path AND l.line_no = b.line_no
WHERE reason IS NOT NULL
