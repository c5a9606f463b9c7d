SELECT country, city, last_name, first_name, customer_id FROM store_customer
