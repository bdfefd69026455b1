-- The ten companies with the most units per country, ties kept.
WITH totals AS (
  SELECT country, company, SUM(quantity)::BIGINT AS units, COUNT(*)::BIGINT AS sales
  FROM deals WHERE country IS NOT NULL AND company IS NOT NULL
  GROUP BY country, company
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY units DESC NULLS LAST) AS rank FROM totals
)
SELECT country, company, units, sales, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
