SELECT date_trunc('month', invoice_date)::DATE AS sale_month, count(*) AS n_invoices,
       sum(total)::DOUBLE AS billed, dense_rank() OVER (ORDER BY sum(total) DESC) AS rnk
FROM invoice
GROUP BY sale_month
