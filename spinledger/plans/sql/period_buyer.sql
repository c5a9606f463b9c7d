-- Each buyer of the twelve months before the latest twelve, with their account and what they did next.
SELECT *, recent IS NULL AS lapsed, coalesce(recent < earlier, false) AS reduced
FROM (
    SELECT customer_id, count(*) FILTER (is_earlier) AS n_earlier,
           sum(total) FILTER (is_earlier) AS earlier, sum(total) FILTER (is_recent) AS recent
    FROM (
        SELECT *, invoice_date > max(invoice_date) OVER () - to_months(12) AS is_recent,
               invoice_date > max(invoice_date) OVER () - to_months(24) AND NOT is_recent AS is_earlier
        FROM invoice
    )
    GROUP BY customer_id
)
LEFT JOIN store_customer USING (customer_id)
WHERE n_earlier > 0
