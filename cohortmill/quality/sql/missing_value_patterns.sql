WITH gaps AS (SELECT CASE WHEN COLUMNS(*) IS NULL THEN alias(COLUMNS(*)) END FROM battery),
patterns AS (SELECT concat_ws(',', *COLUMNS(*)) AS missing_columns FROM gaps)
SELECT missing_columns, len(regexp_extract_all(missing_columns, '[^,]+'))::INT AS n_missing,
       count(*) AS n_rows
FROM patterns GROUP BY missing_columns
