-- uses: parsed_records
SELECT file_path,
       CASE count(bad_column) WHEN 0 THEN 'LOADED' WHEN count(record_no) THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status,
       count(record_no) AS records_parsed, count(record_no) - count(bad_column) AS records_loaded,
       count(bad_column) AS records_rejected,
       count(*) FILTER (len(f) < 10) AS short_records, count(*) FILTER (len(f) > 10) AS long_records,
       min(record_no) FILTER (bad_column IS NOT NULL) AS first_rejected
FROM loadable_files LEFT JOIN parsed_records USING (file_path)
GROUP BY file_path
