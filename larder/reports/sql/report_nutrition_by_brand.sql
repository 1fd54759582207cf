-- uses: brand_facts
SELECT brand_name, avg_energy, avg_sugars FROM brand_facts
