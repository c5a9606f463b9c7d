SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       min(invoice_id) OVER alike AS first_id, count(*) OVER alike AS n_rows
FROM invoice
WINDOW alike AS (
    PARTITION BY customer_id, invoice_date, billing_city, billing_state, billing_country, total, posted_date)
QUALIFY invoice_id > first_id
