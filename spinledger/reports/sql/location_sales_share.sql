WITH place AS (
    SELECT 'country' AS scope, billing_country AS country, NULL::VARCHAR AS city, sum(total) AS amount
    FROM invoice GROUP BY billing_country
    UNION ALL
    SELECT 'city', billing_country, billing_city, sum(total)
    FROM invoice GROUP BY billing_country, billing_city
)
SELECT scope, country, city, amount::DOUBLE AS billed,
       (100 * amount)::DOUBLE / nullif((SELECT sum(total) FROM invoice), 0)::DOUBLE AS share_pct,
       dense_rank() OVER (PARTITION BY scope ORDER BY amount DESC) AS rnk
FROM place
