SELECT CASE grouping(billing_country, billing_state, billing_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS scope,
       billing_country AS country, billing_state AS state, billing_city AS city,
       count(*) AS n_invoices, sum(total)::DOUBLE AS billed,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (
           last_purchase <= (SELECT max(last_purchase) - to_months(3) FROM buyer)) AS n_lapsed
FROM invoice
JOIN buyer USING (customer_id)
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
HAVING count(*) > 0
