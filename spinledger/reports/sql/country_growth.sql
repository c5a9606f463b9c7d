WITH yearly AS (
    SELECT billing_country AS country, year(invoice_date)::INTEGER AS sale_year,
           count(*) AS n, sum(total) AS amount
    FROM invoice
    GROUP BY ALL
)
SELECT this.country, this.sale_year, this.n AS n_invoices, this.amount::DOUBLE AS billed,
       100 * (this.n - prior.n) / prior.n AS invoice_growth_pct,
       (100 * (this.amount - prior.amount))::DOUBLE / nullif(prior.amount, 0)::DOUBLE AS billed_growth_pct
FROM yearly AS this
LEFT JOIN yearly AS prior
    ON prior.country IS NOT DISTINCT FROM this.country AND prior.sale_year = this.sale_year - 1
