SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       (posted_date - invoice_date::DATE)::INTEGER AS days_late
FROM invoice
WHERE days_late > 7
