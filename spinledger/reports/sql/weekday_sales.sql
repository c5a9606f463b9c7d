SELECT isodow(invoice_date)::INTEGER AS weekday, count(*) AS n_invoices, sum(total)::DOUBLE AS billed
FROM invoice
GROUP BY ALL
