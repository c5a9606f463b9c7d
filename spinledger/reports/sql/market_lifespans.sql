SELECT billing_country AS country, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM invoice
GROUP BY ALL
