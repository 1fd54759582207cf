-- uses: stg_products
WITH faults AS (
    SELECT *, if(energy_100g / 4.184e0 <= 900, 'energy_in_kilojoules', 'energy_impossible') AS fault
    FROM stg_products
    WHERE energy_100g > 900
    UNION ALL
    SELECT *, if(sugars_100g > 100, 'sugars_impossible', 'sugars_exceed_energy')
    FROM stg_products
    WHERE sugars_100g > 100 OR sugars_100g * 3.6e0 > energy_100g
)
SELECT id AS product_id, fault, energy_100g, sugars_100g,
       if(fault = 'energy_in_kilojoules', energy_100g / 4.184e0, NULL) AS suggested_energy
FROM faults
