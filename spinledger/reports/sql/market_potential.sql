SELECT country, amount::DOUBLE AS billed,
       all_amount * (wealth / all_wealth) AS expected_billed,
       expected_billed - billed AS headroom,
       dense_rank() OVER (ORDER BY all_amount * (wealth / all_wealth) - amount::DOUBLE DESC) AS rnk
FROM (
    SELECT country, population * income AS wealth, coalesce(sum(total), 0) AS amount,
           (sum(coalesce(sum(total), 0)) OVER ())::DOUBLE AS all_amount,
           sum(population * income) OVER () AS all_wealth
    FROM country_indicator
    LEFT JOIN invoice ON billing_country = country
    WHERE isfinite(income) AND income > 0 AND population > 0
    GROUP BY country, population, income
)
