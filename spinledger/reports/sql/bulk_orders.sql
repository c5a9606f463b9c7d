SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       count(*) AS n_lines, sum(quantity)::BIGINT AS units
FROM invoice
JOIN invoice_line USING (invoice_id)
GROUP BY ALL
HAVING n_lines >= 25
