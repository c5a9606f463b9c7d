SELECT customer_id, first_name, last_name,
       coalesce(company, 'Unknown') AS company, coalesce(city, 'Unknown') AS city,
       coalesce(state, 'Unknown') AS state, coalesce(country, 'Unknown') AS country,
       coalesce(fax, 'Unknown') AS fax
FROM store_customer
