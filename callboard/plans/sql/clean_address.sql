-- Each address without zips and quotes, with commas tidied to ', '.
SELECT id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(address, '\b\d{4}\s\w{2}\b', '', 'g'), '"', '', 'g'), '^[\s,]+|[\s,]+$', '', 'g'), '[\s,]*,[\s,]*', ', ', 'g') AS address FROM staff_profiles
