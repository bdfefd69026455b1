-- The 100 highest parsed sales amounts of every non-null department.
WITH employees AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address,
         CASE WHEN regexp_full_match(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount
  FROM call_stats c JOIN staff_profiles s ON s.id = c.id
  WHERE c.area IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY sales_amount DESC NULLS LAST, id) AS pos
  FROM employees
)
SELECT id, area, calls_made, calls_successful, name, address, sales_amount FROM ordered WHERE pos <= 100
