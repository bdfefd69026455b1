-- Every sale joined to each employee row (call counts joined to profiles) of its caller.
SELECT d.id AS sale_id, d.caller_id, d.company, d.recipient, d.age, d.country, d.product_sold, d.quantity,
       c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
FROM deals d
JOIN call_stats c ON c.id = d.caller_id
JOIN staff_profiles s ON s.id = c.id
