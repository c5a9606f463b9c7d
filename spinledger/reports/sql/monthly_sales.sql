WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), to_months(1))) AS first_day
    FROM invoice
),
monthly AS (
    SELECT first_day::DATE AS sale_month, count(invoice_id) AS n_invoices, coalesce(sum(total), 0) AS amount
    FROM calendar
    LEFT JOIN invoice ON date_trunc('month', invoice_date) = first_day
    GROUP BY ALL
)
SELECT sale_month, n_invoices, amount::DOUBLE AS billed,
       (amount - lag(amount) OVER (ORDER BY sale_month))::DOUBLE AS billed_change,
       (sum(amount) OVER (ORDER BY sale_month))::DOUBLE AS running_billed
FROM monthly
