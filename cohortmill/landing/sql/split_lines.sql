SELECT *,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
           lambda field: CASE
               WHEN regexp_full_match(field, '"(?:[^"]|"")*"?')
               THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               ELSE field
           END
       ) AS fields
FROM battery_lines
