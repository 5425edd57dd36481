WITH lines AS (
  SELECT DISTINCT line_id, lower(first_name) AS f, lower(last_name) AS l, nullif(trim(lower(email)), '') AS e
  FROM renter_batch WHERE customer_id IS NULL
)
SELECT line_id,
       (SELECT min(customer_id) FROM renter r
        WHERE trim(lower(r.first_name)) = trim(f) AND trim(lower(r.last_name)) = trim(l) AND trim(lower(r.email)) = e) AS customer_id,
       coalesce((SELECT min(o.line_id) FROM lines o WHERE trim(o.f) = trim(x.f) AND trim(o.l) = trim(x.l) AND o.e = x.e), line_id) AS first_line_id
FROM lines x
