-- Per department, every caller with the largest summed quantity over all countries, with each distinct name.
WITH areas AS (SELECT DISTINCT id, area FROM call_stats),
totals AS (
  SELECT caller_id AS id, SUM(quantity)::BIGINT AS total_quantity
  FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id
), per_area AS (
  SELECT a.area, t.id, t.total_quantity,
         rank() OVER (PARTITION BY a.area ORDER BY t.total_quantity DESC NULLS LAST) AS r
  FROM totals t JOIN areas a ON a.id = t.id
), names AS (SELECT DISTINCT id, name FROM staff_profiles)
SELECT p.area, p.id, n.name, p.total_quantity
FROM per_area p LEFT JOIN names n ON n.id = p.id
WHERE p.r = 1
