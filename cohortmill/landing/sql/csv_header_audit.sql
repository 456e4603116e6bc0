-- uses: split_lines
WITH headers AS (
    SELECT file_path,
           list_transform(any_value(fields) FILTER (is_header), lambda n: lower(n)) AS names,
           count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines,
           ['user_id', 'age', 'gender', 'education_level', 'country', 'raw_score', 'grand_index']
               AS expected
    FROM split_lines GROUP BY file_path
),
placed AS (
    SELECT *, [list_position(names, n) FOR n IN expected IF list_contains(names, n)] AS places
    FROM headers
)
SELECT file_path,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(names, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF NOT list_contains(expected, n)], ','), '')
           AS extra_columns,
       places <> list_sort(places) AS reordered, names[1:7] = expected AS fits_schema, data_lines
FROM placed
