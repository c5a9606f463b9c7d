SELECT n_lines, count(*) AS n_invoices
FROM (SELECT count(*) AS n_lines FROM invoice_line GROUP BY invoice_id)
GROUP BY n_lines
