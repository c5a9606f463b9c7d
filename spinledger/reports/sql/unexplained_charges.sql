SELECT invoice_id, customer_id, invoice_date, country, total::DOUBLE AS total,
       net::DOUBLE AS net_value, (total - net)::DOUBLE AS unexplained
FROM (
    SELECT invoice_id, invoice.customer_id, invoice.invoice_date, billing_country AS country,
           invoice.total, coalesce(round(sum(amount * (1 - coalesce(discount, 0))), 2), 0) AS net
    FROM invoice
    LEFT JOIN sale USING (invoice_id)
    GROUP BY ALL
)
WHERE total <> net
