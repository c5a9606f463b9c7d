SELECT count(*) AS n_invoices, sum(total)::DOUBLE AS billed,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM invoice
