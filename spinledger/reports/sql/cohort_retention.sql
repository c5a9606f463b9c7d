WITH member AS (
    SELECT customer_id, date_trunc('month', first_purchase)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', first_purchase)) AS cohort_size
    FROM buyer
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date::DATE)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS n_active,
       100 * n_active / cohort_size AS retention_pct, sum(total)::DOUBLE AS billed
FROM invoice
JOIN member USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
