WITH point AS (
    SELECT unnest(['all', 'country']) AS scope, unnest([NULL, country]) AS place, customer_id,
           n_invoices AS x, billed::DOUBLE / n_invoices AS y
    FROM buyer
    LEFT JOIN store_customer USING (customer_id)
)
SELECT a.scope, a.place AS country, count(DISTINCT a.customer_id) AS n_customers,
       sum(sign(a.x - b.x) * sign(a.y - b.y))
           / nullif(sqrt(count(*) FILTER (a.x != b.x) * count(*) FILTER (a.y != b.y)), 0) AS tau
FROM point AS a
JOIN point AS b ON a.scope = b.scope AND a.place IS NOT DISTINCT FROM b.place
GROUP BY ALL
