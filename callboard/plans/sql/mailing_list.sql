-- Marketing addresses without zips and quotes, commas tidied to ", ", and the leftmost zip.
SELECT regexp_replace(
         regexp_replace(
           regexp_replace(regexp_replace(s.address, '\b\d{4}\s\w{2}\b', '', 'g'), '"', '', 'g'),
           '^[\s,]+|[\s,]+$', '', 'g'),
         '[\s,]*,[\s,]*', ', ', 'g') AS address,
       regexp_extract(s.address, '\b\d{4}\s\w{2}\b', 0) AS zip_code
FROM call_stats c JOIN staff_profiles s ON s.id = c.id
WHERE c.area = 'Marketing'
