-- The three most sold products per country and department, ties kept.
WITH areas AS (SELECT DISTINCT id, area FROM call_stats),
totals AS (
  SELECT d.country, a.area, d.product_sold, SUM(d.quantity)::BIGINT AS total_quantity
  FROM deals d JOIN areas a ON a.id = d.caller_id
  WHERE d.country IS NOT NULL AND d.product_sold IS NOT NULL
  GROUP BY d.country, a.area, d.product_sold
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY country, area ORDER BY total_quantity DESC NULLS LAST) AS rank FROM totals
)
SELECT country, area, product_sold, total_quantity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
