SELECT billing_city AS city, billing_state AS state, billing_country AS country,
       count(*) AS n_invoices, sum(total)::DOUBLE AS billed
FROM invoice
GROUP BY ALL
