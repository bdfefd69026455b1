-- Per distinct call-count row: rounded success ratio, its rank in the department, sales and units made.
WITH rows AS (SELECT DISTINCT id, area, calls_made, calls_successful FROM call_stats),
scored AS (
  SELECT *, CASE WHEN calls_made <> 0 THEN sign(calls_successful) * sign(calls_made)
              * CAST(((200 * abs(calls_successful::HUGEINT) + abs(calls_made::HUGEINT)) // (2 * abs(calls_made::HUGEINT))) AS DOUBLE) / 100 END AS success_ratio
  FROM rows
), per_caller AS (
  SELECT caller_id, COUNT(*) AS sales, SUM(quantity) AS units FROM deals WHERE caller_id IS NOT NULL GROUP BY caller_id
)
SELECT s.id, s.area, s.calls_made, s.calls_successful, s.success_ratio,
       CAST(rank() OVER (PARTITION BY s.area ORDER BY s.success_ratio DESC NULLS LAST) AS INTEGER) AS area_rank,
       COALESCE(p.sales, 0)::BIGINT AS sales, COALESCE(p.units, 0)::BIGINT AS units
FROM scored s LEFT JOIN per_caller p ON p.caller_id = s.id
