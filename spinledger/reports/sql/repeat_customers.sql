SELECT sale_year, count(*) AS n_buyers, count(*) FILTER (n >= 2) AS n_repeat,
       100 * n_repeat / n_buyers AS repeat_pct
FROM (SELECT year(invoice_date)::INTEGER AS sale_year, customer_id, count(*) AS n FROM invoice GROUP BY ALL)
GROUP BY sale_year
