-- How well the inputs join: ids in both or one employee table, and sales by caller status.
WITH c AS (SELECT DISTINCT id FROM call_stats), s AS (SELECT DISTINCT id FROM staff_profiles)
SELECT
  (SELECT COUNT(*) FROM c WHERE id IN (SELECT id FROM s))::BIGINT AS matched_ids,
  (SELECT COUNT(*) FROM c WHERE id NOT IN (SELECT id FROM s))::BIGINT AS calls_only_ids,
  (SELECT COUNT(*) FROM s WHERE id NOT IN (SELECT id FROM c))::BIGINT AS staff_only_ids,
  (SELECT COUNT(*) FROM deals WHERE caller_id IS NULL)::BIGINT AS deals_null_caller,
  (SELECT COUNT(*) FROM deals WHERE caller_id IS NOT NULL AND caller_id NOT IN (SELECT id FROM c)
                                AND caller_id NOT IN (SELECT id FROM s))::BIGINT AS deals_unknown_caller,
  (SELECT COUNT(*) FROM deals WHERE caller_id IN (SELECT id FROM c) AND caller_id IN (SELECT id FROM s))::BIGINT AS deals_matched
