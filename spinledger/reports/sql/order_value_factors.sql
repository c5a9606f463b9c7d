WITH figure AS (
    SELECT sum(total)::DOUBLE / count(*) AS avg_total,
           unnest(['n_invoices', 'units_per_invoice', 'price_per_unit']) AS measure,
           unnest([count(*), sum(units) / count(*), sum(worth)::DOUBLE / nullif(sum(units), 0)]) AS value
    FROM (SELECT invoice_id, customer_id, total, sum(quantity) AS units, sum(amount) AS worth FROM sale GROUP BY ALL)
    GROUP BY customer_id
)
SELECT measure, count(value) AS n_customers, nullif(corr(avg_total, value), 'NaN'::DOUBLE) AS correlation
FROM (VALUES ('n_invoices'), ('units_per_invoice'), ('price_per_unit')) AS wanted(measure)
LEFT JOIN figure USING (measure)
GROUP BY measure
