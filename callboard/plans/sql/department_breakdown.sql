-- Per department: summed parsed amounts, call totals and the rounded success percentage label.
WITH totals AS (
  SELECT c.area,
         SUM(CASE WHEN regexp_full_match(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                  THEN TRY_CAST(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END) AS total_sales_amount,
         SUM(c.calls_successful)::BIGINT AS total_calls_successful,
         SUM(c.calls_made)::BIGINT AS total_calls_made
  FROM call_stats c JOIN staff_profiles s ON s.id = c.id
  GROUP BY c.area
), hundredths AS (
  SELECT *, CASE WHEN total_calls_made <> 0 THEN
              sign(total_calls_successful) * sign(total_calls_made)
              * ((20000 * abs(total_calls_successful::HUGEINT) + abs(total_calls_made::HUGEINT))
                 // (2 * abs(total_calls_made::HUGEINT))) END AS k
  FROM totals
)
SELECT area, CAST(total_sales_amount AS DECIMAL(28,2)) AS total_sales_amount, total_calls_successful, total_calls_made,
       regexp_replace(CAST(CAST(k AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS VARCHAR), '(\.[0-9])0$', '\1') || '%'
         AS percentage_successful
FROM hundredths
