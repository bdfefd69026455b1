-- Per country, every caller with the largest summed quantity, with each distinct profile name.
WITH totals AS (
  SELECT country, caller_id AS id, SUM(quantity)::BIGINT AS total_quantity
  FROM deals WHERE country IS NOT NULL AND caller_id IS NOT NULL
  GROUP BY country, caller_id
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_quantity DESC NULLS LAST) AS r FROM totals
), names AS (SELECT DISTINCT id, name FROM staff_profiles)
SELECT b.country, b.id, n.name, b.total_quantity
FROM ranked b LEFT JOIN names n ON n.id = b.id
WHERE b.r = 1
