SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total
FROM invoice
WHERE country <> 'USA'
