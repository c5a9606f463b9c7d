SELECT billing_country AS country, date_trunc('month', invoice_date)::DATE AS sale_month,
       count(*) AS n_invoices, sum(total)::DOUBLE AS billed, max(posted_date) AS last_posted
FROM invoice
GROUP BY ALL
