SELECT billing_country AS country,
       if(billing_country IS NULL, 100, sum(opening - closing) / sum(opening) * 100) AS churn_pct
FROM windowed_invoice
GROUP BY billing_country
HAVING sum(opening) > 0
