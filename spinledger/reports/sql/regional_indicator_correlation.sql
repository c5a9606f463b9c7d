WITH figure AS (
    SELECT income,
           unnest(['billed_per_head', 'avg_total', 'churn_pct']) AS measure,
           unnest([CASE WHEN population > 0 THEN sum(total)::DOUBLE / population END,
                   sum(total)::DOUBLE / count(*),
                   100 * sum(opening - closing) / nullif(sum(opening), 0)]) AS value
    FROM country_indicator
    JOIN windowed_invoice ON billing_country = country
    WHERE isfinite(income)
    GROUP BY country, income, population
)
SELECT measure, count(value) AS n_countries, nullif(corr(income, value), 'NaN'::DOUBLE) AS correlation
FROM (VALUES ('billed_per_head'), ('avg_total'), ('churn_pct')) AS wanted(measure)
LEFT JOIN figure USING (measure)
GROUP BY measure
