WITH marked AS (
    SELECT *, coalesce(invoice_date > lag(invoice_date) OVER (
                  PARTITION BY customer_id ORDER BY invoice_date, invoice_id) + to_days(90), true) AS opens
    FROM invoice
)
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(*) AS n_invoices, sum(total)::DOUBLE AS billed
FROM (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS spell
    FROM marked
)
GROUP BY customer_id, spell
