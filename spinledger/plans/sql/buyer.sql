-- Each customer id on an invoice, with its history.
SELECT *,
       date_diff('month', first_purchase, last_purchase)
           - (strftime(last_purchase, '%d %H:%M:%S.%f')
              < strftime(first_purchase, '%d %H:%M:%S.%f'))::INTEGER AS tenure
FROM (
    SELECT customer_id, count(*) AS n_invoices, sum(total) AS billed,
           min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
    FROM invoice
    GROUP BY customer_id
)
