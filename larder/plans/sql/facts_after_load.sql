-- uses: staged_after_load
WITH winners AS (FROM staged_after_load)
FROM (
    -- include: member_combinations
)
