-- Staff profiles with the amount parsed (at most two decimals) and the leftmost zip code appended.
SELECT id, name, address, CASE WHEN regexp_full_match(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount,
       regexp_extract(address, '\b\d{4}\s\w{2}\b', 0) AS zip_code
FROM staff_profiles
