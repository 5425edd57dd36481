WITH RECURSIVE lines AS (
  SELECT DISTINCT b.* FROM renter_batch b JOIN renter r USING (customer_id)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_id) AS place FROM lines
), versions AS (
  -- Walk along each customer's lines; the values change only with a line that differs.
  SELECT customer_id, 0 AS place, 1 AS version, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
         struct_pack(store_id, first_name, last_name, email, address_id, address, address2, district, city_id, city,
                     country_id, country, postal_code, phone, active, create_date) AS v
  FROM renter
  UNION ALL
  SELECT n.customer_id, CAST(n.place AS INTEGER),
         version + CAST(changed AS INTEGER), CASE WHEN changed THEN n.entered_at ELSE valid_from END,
         CASE WHEN changed THEN n.w ELSE v END
  FROM versions JOIN (
    SELECT customer_id, place, entered_at,
           struct_pack(store_id, first_name, last_name, email, address_id, address, address2, district, city_id, city,
                       country_id, country, postal_code, phone, active, create_date) AS w
    FROM numbered
  ) n ON n.customer_id = versions.customer_id AND n.place = versions.place + 1,
  LATERAL (SELECT n.w IS DISTINCT FROM v AS changed)
), firsts AS (
  SELECT DISTINCT customer_id, version, valid_from, v FROM versions
)
SELECT customer_id, version, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       v.store_id, v.first_name, v.last_name, v.email, v.address_id, v.city, v.country, v.active
FROM firsts
