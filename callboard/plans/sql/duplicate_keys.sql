-- Ids occurring in more than one row of each input, with row copies and distinct versions.
SELECT 'call_stats' AS table_name, id, COUNT(*)::BIGINT AS copies, COUNT(DISTINCT (area, calls_made, calls_successful))::BIGINT AS versions
FROM call_stats GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'staff_profiles', id, COUNT(*)::BIGINT, COUNT(DISTINCT (name, address, sales_amount))::BIGINT
FROM staff_profiles GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'deals', id, COUNT(*)::BIGINT, COUNT(DISTINCT (caller_id, company, recipient, age, country, product_sold, quantity))::BIGINT
FROM deals GROUP BY id HAVING COUNT(*) > 1
