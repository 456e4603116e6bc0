-- uses: decoded_cohort
SELECT 'rows_in_table_folder' AS key, count(*)::VARCHAR AS value FROM decoded_cohort
UNION ALL VALUES ('format', 'parquet'),
                 ('write.parquet.compression-codec', 'snappy'),
                 ('write.metadata.compression-codec', 'gzip')
