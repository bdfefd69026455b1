-- One row per sales row and rule it breaks.
WITH known AS (SELECT id FROM call_stats UNION SELECT id FROM staff_profiles),
per_id AS (SELECT id, COUNT(*) AS copies FROM deals GROUP BY id),
rows AS (
  SELECT d.*, p.copies, (d.caller_id IS NOT NULL AND k.id IS NULL) AS unknown
  FROM deals d JOIN per_id p ON p.id = d.id LEFT JOIN known k ON k.id = d.caller_id
)
SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'caller_missing' AS rule FROM rows WHERE caller_id IS NULL
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'caller_unknown' FROM rows WHERE unknown
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'quantity_missing' FROM rows WHERE quantity IS NULL
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'quantity_not_positive' FROM rows WHERE quantity <= 0
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'product_missing' FROM rows WHERE product_sold IS NULL
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'country_missing' FROM rows WHERE country IS NULL
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'age_impossible' FROM rows WHERE age < 0 OR age > 130
UNION ALL SELECT id, caller_id, company, recipient, age, country, product_sold, quantity, 'id_repeated' FROM rows WHERE copies > 1
