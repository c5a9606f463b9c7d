SELECT billing_country AS country, count(DISTINCT customer_id) AS n_customers,
       sum(total)::DOUBLE / count(DISTINCT customer_id) AS avg_billed,
       coalesce(sum(units), 0)::DOUBLE / count(DISTINCT customer_id) AS avg_units
FROM invoice
LEFT JOIN (SELECT invoice_id, sum(quantity) AS units FROM invoice_line GROUP BY ALL) USING (invoice_id)
GROUP BY ALL
