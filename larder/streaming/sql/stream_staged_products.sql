-- uses: stg_products
FROM stg_products JOIN (SELECT id, count(*) AS sightings FROM cleaned_rows GROUP BY id) USING (id)
