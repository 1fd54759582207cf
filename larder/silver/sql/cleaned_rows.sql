-- uses: cleaned_values
SELECT * EXCLUDE (raw) FROM cleaned_values WHERE product_name <> ''
