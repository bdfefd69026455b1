-- The amount text next to its parsed value (at most two decimals).
SELECT id, sales_amount AS sales_amount_text, CASE WHEN regexp_full_match(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount FROM staff_profiles
