-- The IT department's 100 highest parsed sales amounts, nulls last, then by id.
WITH employees AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address,
         CASE WHEN regexp_full_match(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount
  FROM call_stats c JOIN staff_profiles s ON s.id = c.id
  WHERE c.area = 'IT'
)
SELECT * FROM employees ORDER BY sales_amount DESC NULLS LAST, id LIMIT 100
