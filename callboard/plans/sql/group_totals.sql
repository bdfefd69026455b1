-- Call totals per department text.
SELECT area, SUM(calls_made)::BIGINT AS total_calls_made, SUM(calls_successful)::BIGINT AS total_calls_successful FROM call_stats GROUP BY area
