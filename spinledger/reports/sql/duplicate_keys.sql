SELECT first_name, last_name, min(customer_id) AS first_id, count(*) AS n_rows
FROM store_customer
GROUP BY ALL
HAVING n_rows > 1
