SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       total::DOUBLE / nullif((sum(total) OVER ())::DOUBLE / count(*) OVER (), 0) AS times_average
FROM invoice
QUALIFY times_average > 5
