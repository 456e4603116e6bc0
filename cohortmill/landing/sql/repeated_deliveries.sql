WITH files AS (
    SELECT file_path, count(*) AS n_lines, arg_min(line_text, line_no) AS header,
           list(line_text ORDER BY line_text) AS content
    FROM battery_lines GROUP BY file_path
)
SELECT file_path, n_lines, min(file_path) OVER (PARTITION BY header, content) AS original_path,
       original_path <> file_path AS is_repeat
FROM files
