-- Call counts with calls_made renamed to attempts and area to department.
SELECT id, area AS department, calls_made AS attempts, calls_successful FROM call_stats
