WITH figure AS (
    SELECT country, income,
           unnest(['billed_per_head', 'avg_total', 'churn_pct']) AS measure,
           unnest([CASE WHEN population > 0 THEN sum(total)::DOUBLE / population END,
                   sum(total)::DOUBLE / count(*),
                   100 * sum(opening - closing) / nullif(sum(opening), 0)]) AS value
    FROM country_indicator
    JOIN windowed_invoice ON billing_country = country
    WHERE isfinite(income)
    GROUP BY country, income, population
)
SELECT measure, count(DISTINCT a.country) AS n_countries,
       sum(sign(a.income - b.income) * sign(a.value - b.value))
           / nullif(sqrt(count(*) FILTER (a.income != b.income)
                         * count(*) FILTER (a.value != b.value)), 0) AS tau
FROM figure AS a
JOIN figure AS b USING (measure)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY measure
