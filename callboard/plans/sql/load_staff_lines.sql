-- Records of the raw staff export: four well-quoted fields with an integer id, header and blank lines skipped.
WITH fields AS (
  SELECT line_no, line,
         '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)$' AS pattern
  FROM staff_lines
  WHERE line <> 'id,name,address,sales_amount' AND NOT regexp_full_match(line, '\s*')
), raw AS (
  SELECT line_no,
         regexp_extract(line, pattern, 1) AS f1, regexp_extract(line, pattern, 2) AS f2,
         regexp_extract(line, pattern, 3) AS f3, regexp_extract(line, pattern, 4) AS f4
  FROM fields WHERE regexp_matches(line, pattern)
), unquoted AS (
  SELECT line_no,
         CASE WHEN f1 LIKE '"%' THEN replace(substring(f1, 2, length(f1) - 2), '""', '"') WHEN f1 = '' THEN NULL ELSE f1 END AS id_text,
         CASE WHEN f2 LIKE '"%' THEN replace(substring(f2, 2, length(f2) - 2), '""', '"') WHEN f2 = '' THEN NULL ELSE f2 END AS name,
         CASE WHEN f3 LIKE '"%' THEN replace(substring(f3, 2, length(f3) - 2), '""', '"') WHEN f3 = '' THEN NULL ELSE f3 END AS address,
         CASE WHEN f4 LIKE '"%' THEN replace(substring(f4, 2, length(f4) - 2), '""', '"') WHEN f4 = '' THEN NULL ELSE f4 END AS sales_amount
  FROM raw
)
SELECT line_no, TRY_CAST(id_text AS BIGINT) AS id, name, address, sales_amount
FROM unquoted
WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
