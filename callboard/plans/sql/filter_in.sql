-- Call counts of the IT and Marketing departments (exact text).
SELECT id, area, calls_made, calls_successful FROM call_stats WHERE area IN ('IT', 'Marketing')
