-- Top three per department by the share of successful calls rounded half up to two decimals, ties kept, share above 0.75.
WITH employees AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address,
         CASE WHEN regexp_full_match(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS sales_amount,
         CASE WHEN c.calls_made <> 0 THEN sign(c.calls_successful) * sign(c.calls_made) * CAST(((200 * abs(c.calls_successful::HUGEINT) + abs(c.calls_made::HUGEINT)) // (2 * abs(c.calls_made::HUGEINT))) AS DOUBLE) / 100 END AS share
  FROM call_stats c JOIN staff_profiles s ON s.id = c.id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY area ORDER BY share DESC NULLS LAST) AS rank FROM employees
)
SELECT id, area, calls_made, calls_successful, name, address, sales_amount,
       share AS percentage_successful_calls, CAST(rank AS INTEGER) AS rank
FROM ranked
WHERE rank <= 3 AND share > 0.75
