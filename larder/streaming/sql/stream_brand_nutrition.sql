-- uses: brand_facts
FROM brand_facts
