SELECT customer_id, first_name || ' ' || last_name AS customer_name, billing_country AS country,
       invoice_date, sum(total)::DOUBLE AS billed, count(*) AS n_invoices
FROM invoice
LEFT JOIN store_customer USING (customer_id)
GROUP BY ALL
