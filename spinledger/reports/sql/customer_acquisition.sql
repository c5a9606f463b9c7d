WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), to_months(1))) AS first_day
    FROM invoice
)
SELECT first_day::DATE AS sale_month, count(customer_id) AS n_new,
       (sum(count(customer_id)) OVER (ORDER BY first_day))::BIGINT AS n_total
FROM calendar
LEFT JOIN buyer ON date_trunc('month', first_purchase) = first_day
GROUP BY first_day
