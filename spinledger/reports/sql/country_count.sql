SELECT count(DISTINCT country) AS n_countries FROM store_customer
