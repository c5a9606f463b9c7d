WITH member AS (
    SELECT DISTINCT customer_id,
           customer_id NOT IN (
               SELECT customer_id FROM invoice WHERE year(invoice_date) = 2020 AND month(invoice_date) >= 11
           ) AS lost
    FROM invoice
    WHERE year(invoice_date) = 2017 AND month(invoice_date) <= 3
)
SELECT if(grouping(country) = 1, 'all', 'country') AS scope, country,
       count(*) AS n_opening, count(*) FILTER (lost) AS n_lost,
       100 * n_lost / nullif(n_opening, 0) AS churn_pct
FROM member
LEFT JOIN store_customer USING (customer_id)
GROUP BY ROLLUP (country)
