-- Call counts joined to staff profiles on id; every pair of matching rows is one row.
SELECT c.id, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM call_stats c JOIN staff_profiles s ON s.id = c.id
