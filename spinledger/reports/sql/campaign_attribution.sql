WITH credited AS (
    SELECT purchase.*, campaign_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) = 1 AS is_first
        FROM invoice
    ) AS purchase
    LEFT JOIN (SELECT * FROM reaction WHERE kind IN ('click', 'attend') AND campaign_id IS NOT NULL) AS touch
        ON touch.customer_id = purchase.customer_id
        AND ts BETWEEN invoice_date - to_hours(168) AND invoice_date
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT campaign_id, count(*) AS n_invoices, sum(total)::DOUBLE AS billed,
       count(DISTINCT customer_id) AS n_buyers, count(*) FILTER (is_first) AS n_new_buyers
FROM credited
GROUP BY campaign_id
