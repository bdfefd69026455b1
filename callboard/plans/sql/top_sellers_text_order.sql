-- The IT top 100 with the amount kept as text and sorted by code point, nulls last, then by id.
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM call_stats c JOIN staff_profiles s ON s.id = c.id
WHERE c.area = 'IT'
ORDER BY s.sales_amount COLLATE "binary" DESC NULLS LAST, c.id
LIMIT 100
