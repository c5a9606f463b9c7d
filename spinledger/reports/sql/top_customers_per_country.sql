SELECT store_customer.country, first_name, last_name
FROM store_customer
LEFT JOIN sale USING (customer_id)
GROUP BY store_customer.country, first_name, last_name
QUALIFY rank() OVER (PARTITION BY store_customer.country ORDER BY sum(amount) DESC NULLS LAST) <= 5
