WITH files AS (
    SELECT file_path, count(*) AS n_lines, list(line_text ORDER BY line_no) AS content
    FROM battery_lines GROUP BY file_path HAVING count(*) > 1
)
SELECT a.file_path, a.n_lines, b.file_path AS full_path, b.n_lines AS full_lines
FROM files a JOIN files b
  ON a.content[1] = b.content[1] AND starts_with(b.content[2], a.content[2])
WHERE a.content <> b.content
  AND a.content[:a.n_lines - 1] = b.content[:a.n_lines - 1]
  AND starts_with(b.content[a.n_lines], a.content[a.n_lines])
  AND (a.content[a.n_lines] <> '' OR b.content[a.n_lines] = '')
QUALIFY row_number() OVER (PARTITION BY a.file_path ORDER BY b.n_lines DESC, b.file_path) = 1
