-- Per department: sales rows, summed quantity and distinct callers, each sale counted in every department of its caller.
WITH areas AS (SELECT DISTINCT id, area FROM call_stats)
SELECT a.area, COUNT(*)::BIGINT AS sales, SUM(d.quantity)::BIGINT AS units, COUNT(DISTINCT d.caller_id)::BIGINT AS callers
FROM deals d JOIN areas a ON a.id = d.caller_id
GROUP BY a.area
