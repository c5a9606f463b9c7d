SELECT first_name || ' ' || last_name AS customer_name
FROM sale
JOIN store_customer USING (customer_id)
JOIN genre USING (genre_id)
GROUP BY customer_name
HAVING count(DISTINCT genre.name) >= 3
