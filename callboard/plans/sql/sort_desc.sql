-- Every staff profile by parsed amount, largest first, nulls last, then by id.
SELECT id, name, address, CASE WHEN regexp_full_match(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount FROM staff_profiles ORDER BY sales_amount DESC NULLS LAST, id
