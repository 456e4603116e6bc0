-- uses: bound_fields
SELECT file_path, column_no, column_name,
       CASE WHEN count(text) = 0 OR count(number) < count(text) THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) = count(text) THEN 'int'
            WHEN count(whole) = count(text) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(text) AS n_values, count(text) - count(number) AS n_text
FROM bound_fields
GROUP BY file_path, column_no, column_name
