SELECT company, count(DISTINCT country) AS countries, count(DISTINCT caller_id) AS callers,
       count(*) AS sales, sum(quantity)::BIGINT AS units
FROM deals
WHERE company IS NOT NULL
GROUP BY company
HAVING count(DISTINCT country) > 1 OR count(DISTINCT caller_id) > 1
