SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       row_number() OVER (ORDER BY total DESC, invoice_id) AS rnk
FROM invoice
QUALIFY rnk <= 100
