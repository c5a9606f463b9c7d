SELECT year(invoice_date)::INTEGER AS sale_year,
       count(DISTINCT customer_id) AS n_buyers,
       count(DISTINCT customer_id) FILTER (discounted) AS n_discounted,
       count(*) FILTER (is_first) AS n_new,
       count(*) FILTER (is_first AND discounted) AS n_new_discounted
FROM (
    SELECT *, invoice_id IN (SELECT invoice_id FROM invoice_line WHERE discount > 0) AS discounted,
           row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) = 1 AS is_first
    FROM invoice
)
GROUP BY sale_year
