SELECT billing_country AS country, count(DISTINCT customer_id) AS n_customers,
       sum(total)::DOUBLE / count(*) AS avg_total, count(quantity) AS n_lines
FROM invoice
LEFT JOIN invoice_line USING (invoice_id)
GROUP BY ALL
