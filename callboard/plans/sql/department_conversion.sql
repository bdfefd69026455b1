-- Per department: employees, calls, success percentage, summed amounts, units and units per successful call.
WITH employees AS (
  SELECT c.id, c.area, c.calls_made, c.calls_successful,
         CASE WHEN regexp_full_match(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_replace(s.sales_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM call_stats c JOIN staff_profiles s ON s.id = c.id
), calls AS (
  SELECT area, COUNT(DISTINCT id)::BIGINT AS employees, SUM(calls_made)::BIGINT AS calls_made,
         SUM(calls_successful)::BIGINT AS calls_successful, SUM(amount) AS sales_amount
  FROM employees GROUP BY area
), areas AS (SELECT DISTINCT id, area FROM call_stats),
units AS (
  SELECT a.area, SUM(d.quantity) AS units
  FROM deals d JOIN areas a ON a.id = d.caller_id
  GROUP BY a.area
), joined AS (
  SELECT c.*, u.units FROM calls c LEFT JOIN units u ON u.area IS NOT DISTINCT FROM c.area
)
SELECT area, employees, calls_made, calls_successful,
       CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made)
            * CAST(((20000 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) AS DOUBLE) / 100 END AS success_percent,
       CAST(sales_amount AS DECIMAL(28,2)) AS sales_amount,
       COALESCE(units, 0)::BIGINT AS units,
       CASE WHEN calls_successful <> 0 AND units IS NOT NULL THEN sign(units) * sign(calls_successful)
            * CAST(((200 * abs(units::HUGEINT) + abs(calls_successful::HUGEINT)) // (2 * abs(calls_successful::HUGEINT))) AS DOUBLE) / 100 END
         AS units_per_successful_call
FROM joined
