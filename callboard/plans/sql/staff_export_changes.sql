-- Employees whose rows differ between the next staff export and the current profiles.
WITH fields AS (
  SELECT line,
         '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)$' AS pattern
  FROM staff_export
  WHERE line <> 'id,name,address,sales_amount' AND NOT regexp_full_match(line, '\s*')
), raw AS (
  SELECT unnest([1, 2, 3, 4]) AS place, row_number() OVER () AS record,
         [regexp_extract(line, pattern, 1), regexp_extract(line, pattern, 2),
          regexp_extract(line, pattern, 3), regexp_extract(line, pattern, 4)] AS parts
  FROM fields WHERE regexp_matches(line, pattern)
), unquoted AS (
  SELECT record, place,
         CASE WHEN parts[place] LIKE '"%' THEN replace(substring(parts[place], 2, length(parts[place]) - 2), '""', '"')
              ELSE parts[place] END AS value
  FROM raw
), records AS (
  SELECT max(value) FILTER (place = 1) AS id_text, nullif(max(value) FILTER (place = 2), '') AS name,
         nullif(max(value) FILTER (place = 3), '') AS address, nullif(max(value) FILTER (place = 4), '') AS sales_amount
  FROM unquoted GROUP BY record
), export AS (
  SELECT DISTINCT TRY_CAST(id_text AS BIGINT) AS id, name, address, sales_amount
  FROM records WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
), profiles AS (
  SELECT DISTINCT id, nullif(name, '') AS name, nullif(address, '') AS address, nullif(sales_amount, '') AS sales_amount
  FROM staff_profiles
), differing AS (
  SELECT id FROM (FROM export EXCEPT FROM profiles) UNION SELECT id FROM (FROM profiles EXCEPT FROM export)
), names AS (
  SELECT id FROM (SELECT id, name FROM export EXCEPT SELECT id, name FROM profiles)
  UNION SELECT id FROM (SELECT id, name FROM profiles EXCEPT SELECT id, name FROM export)
), addresses AS (
  SELECT id FROM (SELECT id, address FROM export EXCEPT SELECT id, address FROM profiles)
  UNION SELECT id FROM (SELECT id, address FROM profiles EXCEPT SELECT id, address FROM export)
), amounts AS (
  SELECT id FROM (SELECT id, sales_amount FROM export EXCEPT SELECT id, sales_amount FROM profiles)
  UNION SELECT id FROM (SELECT id, sales_amount FROM profiles EXCEPT SELECT id, sales_amount FROM export)
), named AS (
  SELECT id, CASE WHEN id NOT IN (SELECT id FROM profiles) THEN 'new'
                  WHEN id NOT IN (SELECT id FROM export) THEN 'gone' ELSE 'changed' END AS change
  FROM differing
)
SELECT id, change,
       CASE WHEN change = 'changed' THEN id IN (SELECT id FROM names) END AS name_changed,
       CASE WHEN change = 'changed' THEN id IN (SELECT id FROM addresses) END AS address_changed,
       CASE WHEN change = 'changed' THEN id IN (SELECT id FROM amounts) END AS sales_amount_changed
FROM named
