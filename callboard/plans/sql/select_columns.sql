-- Staff profiles reduced to name and id.
SELECT name, id FROM staff_profiles
