SELECT DISTINCT billing_country AS country, billing_state AS state, billing_city AS city FROM invoice
