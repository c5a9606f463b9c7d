SELECT country, count(DISTINCT customer_id) AS n_participants, count(*) AS n_attendances
FROM reaction
LEFT JOIN store_customer USING (customer_id)
WHERE kind = 'attend' AND customer_id IS NOT NULL
GROUP BY country
