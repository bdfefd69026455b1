-- Raw staff export lines that are not valid records, with the first reason that applies.
WITH content AS (
  SELECT line_no, line FROM staff_lines
  WHERE line <> 'id,name,address,sales_amount' AND NOT regexp_full_match(line, '\s*')
), shaped AS (
  SELECT line_no, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well_formed,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|)){3}') AS four_fields,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"][^,]*|)', 1) AS f1
  FROM content
), checked AS (
  SELECT line_no, line, well_formed, four_fields,
         CASE WHEN f1 LIKE '"%' THEN replace(substring(f1, 2, length(f1) - 2), '""', '"') WHEN f1 = '' THEN NULL ELSE f1 END AS id_text
  FROM shaped
)
SELECT line_no, line,
       CASE WHEN NOT well_formed THEN 'unbalanced_quotes'
            WHEN NOT four_fields THEN 'wrong_field_count'
            WHEN id_text IS NULL OR NOT regexp_full_match(id_text, '-?[0-9]+') THEN 'id_not_integer'
            ELSE 'id_out_of_range' END AS reason
FROM checked
WHERE NOT (well_formed AND four_fields AND id_text IS NOT NULL AND regexp_full_match(id_text, '-?[0-9]+')
           AND TRY_CAST(id_text AS BIGINT) IS NOT NULL)
