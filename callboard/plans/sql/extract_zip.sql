-- The leftmost zip code of each address.
SELECT id, address, regexp_extract(address, '\b\d{4}\s\w{2}\b', 0) AS zip_code FROM staff_profiles
