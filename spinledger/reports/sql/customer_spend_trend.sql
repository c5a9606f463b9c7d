SELECT invoice_id, customer_id, invoice_date, total::DOUBLE AS total,
       row_number() OVER history AS purchase_no,
       (invoice.total - lag(invoice.total) OVER history)::DOUBLE AS total_change
FROM invoice
WINDOW history AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
