SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total
FROM invoice
QUALIFY invoice_date > max(invoice_date) OVER () - to_months(3)
