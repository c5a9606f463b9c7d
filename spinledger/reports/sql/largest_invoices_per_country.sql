SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       rank() OVER (PARTITION BY billing_country ORDER BY total DESC) AS rnk
FROM invoice
QUALIFY rnk <= 3
