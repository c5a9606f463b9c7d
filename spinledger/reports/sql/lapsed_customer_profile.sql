SELECT country, status, count(*) AS n_customers,
       sum(n_invoices) / count(*) AS avg_invoices, sum(billed)::DOUBLE / count(*) AS avg_billed
FROM (
    SELECT *, if(last_purchase > max(last_purchase) OVER () - to_months(3), 'active', 'lapsed') AS status
    FROM buyer
)
LEFT JOIN store_customer USING (customer_id)
GROUP BY ALL
