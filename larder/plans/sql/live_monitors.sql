-- uses: duplicate_check_report, layer_counts, load_then_build
WITH built AS (
    SELECT 'duplicates' AS monitor, check_type AS label, key_value, occurrence_count AS row_count FROM duplicate_check_report
    UNION ALL SELECT 'layers', layer, NULL, row_count FROM layer_counts
), rebuilt AS (
    SELECT 'duplicates' AS monitor, label, key_value, count(*) AS row_count
    FROM (
        SELECT 'RAW - By ID' AS label, id AS key_value FROM raw_after_load
        UNION ALL SELECT 'RAW - By Code', code FROM raw_after_load WHERE code <> ''
        UNION ALL SELECT 'SILVER - By ID', id FROM staged_after_load
        UNION ALL SELECT 'GOLD - By Product SK', product_sk FROM load_then_build WHERE is_current
    )
    GROUP BY ALL
    HAVING count(*) > 1
    UNION ALL SELECT 'layers', 'RAW', NULL, count(*) FROM raw_after_load
    UNION ALL SELECT 'layers', 'SILVER - Products', NULL, count(*) FROM staged_after_load
    UNION ALL SELECT 'layers', 'GOLD - Fact', NULL, count(*) FROM facts_after_load
    UNION ALL SELECT 'layers', 'GOLD - Dim Product', NULL, count(*) FROM load_then_build
)
SELECT 'built' AS moment, * FROM built
UNION ALL SELECT 'loaded', * FROM built WHERE label NOT LIKE 'RAW%'
UNION ALL SELECT 'loaded', * FROM rebuilt WHERE label LIKE 'RAW%'
UNION ALL SELECT 'rebuilt', * FROM rebuilt
