-- uses: split_lines
WITH columns AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM split_lines WHERE is_header
)
SELECT c.file_path, line_no, column_no, column_name, nullif(fields[column_no], '') AS text,
       CASE WHEN text ~ ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *'
            THEN TRY_CAST(trim(text) AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(text) AS BIGINT) END AS whole
FROM columns c LEFT JOIN split_lines l ON c.file_path = l.file_path AND NOT is_header
