-- uses: accepted_records
FROM accepted_records
