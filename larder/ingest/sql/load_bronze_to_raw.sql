-- uses: accepted_records
SELECT * EXCLUDE (landed_at) FROM accepted_records
