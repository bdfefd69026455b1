-- Per country text: sales rows, summed quantity, distinct companies and distinct callers.
SELECT country, COUNT(*)::BIGINT AS sales, SUM(quantity)::BIGINT AS units,
       COUNT(DISTINCT company)::BIGINT AS companies, COUNT(DISTINCT caller_id)::BIGINT AS callers
FROM deals GROUP BY country
