WITH r AS (SELECT DISTINCT * FROM rental),
paid AS (
  SELECT rental_id, count(*) AS payments, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id
), names AS (
  SELECT film_id, list_sort(list(DISTINCT name)) AS categories FROM film_category JOIN category USING (category_id) GROUP BY film_id
)
SELECT r.rental_id, r.rental_date, r.return_date, strftime(r.rental_date, '%Y-%m') AS month, r.customer_id,
       c.store_id AS home_store_id, c.country, r.inventory_id, i.store_id, i.film_id, f.title, f.rating, f.rental_rate,
       coalesce(n.categories, []) AS categories, r.staff_id, s.store_id AS staff_store_id,
       CASE WHEN r.return_date IS NOT NULL AND f.film_id IS NOT NULL
            THEN greatest(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) - f.rental_duration, 0) END AS days_late,
       coalesce(p.payments, 0) AS payments, coalesce(p.amount, 0) AS amount_paid
FROM r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN names n ON n.film_id = i.film_id
LEFT JOIN renter c ON c.customer_id = r.customer_id LEFT JOIN staff s ON s.staff_id = r.staff_id LEFT JOIN paid p ON p.rental_id = r.rental_id
