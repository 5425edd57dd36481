-- Rows breaking each declared rule, one row per rule.
SELECT 'rental' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM rental) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental)) AS violations
UNION ALL
SELECT 'rental', 'not_null', 'rental_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE rental_id IS NULL)
UNION ALL
SELECT 'rental', 'not_null', 'rental_date', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE rental_date IS NULL)
UNION ALL
SELECT 'rental', 'not_null', 'inventory_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE inventory_id IS NULL)
UNION ALL
SELECT 'rental', 'not_null', 'customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE customer_id IS NULL)
UNION ALL
SELECT 'rental', 'not_null', 'staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE staff_id IS NULL)
UNION ALL
SELECT 'rental', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) WHERE last_update IS NULL)
UNION ALL
SELECT 'rental', 'primary_key', 'rental_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM rental) WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'rental', 'unique_key', 'rental_date,inventory_id,customer_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM rental) WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY rental_date, inventory_id, customer_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'rental', 'foreign_key', 'inventory_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) x WHERE x.inventory_id IS NOT NULL AND x.inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL))
UNION ALL
SELECT 'rental', 'foreign_key', 'customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'rental', 'foreign_key', 'staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rental) x WHERE x.staff_id IS NOT NULL AND x.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL))
UNION ALL
SELECT 'payment' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM payment) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment)) AS violations
UNION ALL
SELECT 'payment', 'not_null', 'payment_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) WHERE payment_id IS NULL)
UNION ALL
SELECT 'payment', 'not_null', 'customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) WHERE customer_id IS NULL)
UNION ALL
SELECT 'payment', 'not_null', 'staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) WHERE staff_id IS NULL)
UNION ALL
SELECT 'payment', 'not_null', 'amount', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) WHERE amount IS NULL)
UNION ALL
SELECT 'payment', 'not_null', 'payment_date', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) WHERE payment_date IS NULL)
UNION ALL
SELECT 'payment', 'primary_key', 'payment_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM payment) WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'payment', 'foreign_key', 'customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'payment', 'foreign_key', 'staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) x WHERE x.staff_id IS NOT NULL AND x.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL))
UNION ALL
SELECT 'payment', 'foreign_key', 'rental_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment) x WHERE x.rental_id IS NOT NULL AND x.rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL))
UNION ALL
SELECT 'film_change' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM film_change) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_change)) AS violations
UNION ALL
SELECT 'film_change', 'not_null', 'seq', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_change) WHERE seq IS NULL)
UNION ALL
SELECT 'film_change', 'not_null', 'op', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_change) WHERE op IS NULL)
UNION ALL
SELECT 'film_change', 'not_null', 'changed_at', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_change) WHERE changed_at IS NULL)
UNION ALL
SELECT 'film_change', 'domain', 'op', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_change) WHERE op IS NOT NULL AND op NOT IN ('I', 'U', 'D'))
UNION ALL
SELECT 'film' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM film) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film)) AS violations
UNION ALL
SELECT 'film', 'not_null', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE film_id IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'title', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE title IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'language_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE language_id IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'rental_duration', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE rental_duration IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'rental_rate', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE rental_rate IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'replacement_cost', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE replacement_cost IS NULL)
UNION ALL
SELECT 'film', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE last_update IS NULL)
UNION ALL
SELECT 'film', 'domain', 'rating', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
UNION ALL
SELECT 'film', 'domain', 'special_features', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film) WHERE len(list_filter(special_features, lambda x: x IS NULL OR x NOT IN ('Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'))) > 0)
UNION ALL
SELECT 'film', 'primary_key', 'film_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM film) WHERE film_id IS NOT NULL GROUP BY film_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'category' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM category) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category)) AS violations
UNION ALL
SELECT 'category', 'not_null', 'category_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category) WHERE category_id IS NULL)
UNION ALL
SELECT 'category', 'not_null', 'name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category) WHERE name IS NULL)
UNION ALL
SELECT 'category', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category) WHERE last_update IS NULL)
UNION ALL
SELECT 'category', 'primary_key', 'category_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM category) WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'film_category' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM film_category) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category)) AS violations
UNION ALL
SELECT 'film_category', 'not_null', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category) WHERE film_id IS NULL)
UNION ALL
SELECT 'film_category', 'not_null', 'category_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category) WHERE category_id IS NULL)
UNION ALL
SELECT 'film_category', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category) WHERE last_update IS NULL)
UNION ALL
SELECT 'film_category', 'primary_key', 'film_id,category_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM film_category) WHERE film_id IS NOT NULL AND category_id IS NOT NULL GROUP BY film_id, category_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'film_category', 'foreign_key', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category) x WHERE x.film_id IS NOT NULL AND x.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL))
UNION ALL
SELECT 'film_category', 'foreign_key', 'category_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_category) x WHERE x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL))
UNION ALL
SELECT 'actor' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM actor) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor)) AS violations
UNION ALL
SELECT 'actor', 'not_null', 'actor_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor) WHERE actor_id IS NULL)
UNION ALL
SELECT 'actor', 'not_null', 'first_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor) WHERE first_name IS NULL)
UNION ALL
SELECT 'actor', 'not_null', 'last_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor) WHERE last_name IS NULL)
UNION ALL
SELECT 'actor', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor) WHERE last_update IS NULL)
UNION ALL
SELECT 'actor', 'primary_key', 'actor_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM actor) WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'film_actor' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM film_actor) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor)) AS violations
UNION ALL
SELECT 'film_actor', 'not_null', 'actor_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor) WHERE actor_id IS NULL)
UNION ALL
SELECT 'film_actor', 'not_null', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor) WHERE film_id IS NULL)
UNION ALL
SELECT 'film_actor', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor) WHERE last_update IS NULL)
UNION ALL
SELECT 'film_actor', 'primary_key', 'actor_id,film_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM film_actor) WHERE actor_id IS NOT NULL AND film_id IS NOT NULL GROUP BY actor_id, film_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'film_actor', 'foreign_key', 'actor_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor) x WHERE x.actor_id IS NOT NULL AND x.actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL))
UNION ALL
SELECT 'film_actor', 'foreign_key', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_actor) x WHERE x.film_id IS NOT NULL AND x.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL))
UNION ALL
SELECT 'inventory' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM inventory) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory)) AS violations
UNION ALL
SELECT 'inventory', 'not_null', 'inventory_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) WHERE inventory_id IS NULL)
UNION ALL
SELECT 'inventory', 'not_null', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) WHERE film_id IS NULL)
UNION ALL
SELECT 'inventory', 'not_null', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) WHERE store_id IS NULL)
UNION ALL
SELECT 'inventory', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) WHERE last_update IS NULL)
UNION ALL
SELECT 'inventory', 'primary_key', 'inventory_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM inventory) WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'inventory', 'foreign_key', 'film_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) x WHERE x.film_id IS NOT NULL AND x.film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL))
UNION ALL
SELECT 'inventory', 'foreign_key', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM inventory) x WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'renter' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM renter) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter)) AS violations
UNION ALL
SELECT 'renter', 'not_null', 'customer_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE customer_id IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE store_id IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'first_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE first_name IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'last_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE last_name IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'address_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE address_id IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'address', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE address IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'district', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE district IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'city_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE city_id IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'city', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE city IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'country_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE country_id IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'country', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE country IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'phone', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE phone IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'active', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE active IS NULL)
UNION ALL
SELECT 'renter', 'not_null', 'create_date', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) WHERE create_date IS NULL)
UNION ALL
SELECT 'renter', 'primary_key', 'customer_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM renter) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'renter', 'foreign_key', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM renter) x WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'staff' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM staff) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff)) AS violations
UNION ALL
SELECT 'staff', 'not_null', 'staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE staff_id IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'first_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE first_name IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'last_name', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE last_name IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'address_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE address_id IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'address', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE address IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'district', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE district IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'city_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE city_id IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'city', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE city IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'country_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE country_id IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'country', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE country IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'phone', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE phone IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE store_id IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'active', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE active IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'username', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE username IS NULL)
UNION ALL
SELECT 'staff', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) WHERE last_update IS NULL)
UNION ALL
SELECT 'staff', 'primary_key', 'staff_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM staff) WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'staff', 'foreign_key', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM staff) x WHERE x.store_id IS NOT NULL AND x.store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL))
UNION ALL
SELECT 'store' AS table_name, 'repeat' AS kind, '*' AS columns, (SELECT COUNT(*) FROM store) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store)) AS violations
UNION ALL
SELECT 'store', 'not_null', 'store_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE store_id IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'manager_staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE manager_staff_id IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'address_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE address_id IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'address', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE address IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'district', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE district IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'city_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE city_id IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'city', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE city IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'country_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE country_id IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'country', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE country IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'phone', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE phone IS NULL)
UNION ALL
SELECT 'store', 'not_null', 'last_update', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) WHERE last_update IS NULL)
UNION ALL
SELECT 'store', 'primary_key', 'store_id', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM store) WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'store', 'foreign_key', 'manager_staff_id', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store) x WHERE x.manager_staff_id IS NOT NULL AND x.manager_staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL))
