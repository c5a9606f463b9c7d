SELECT city, country, count(*) AS n_customers FROM store_customer GROUP BY ALL
