SELECT billing_country AS country, count(*) AS n_invoices, sum(total)::DOUBLE / count(*) AS avg_total
FROM invoice
GROUP BY ALL
