SELECT billing_city AS city,
       if(billing_city IS NULL, 100, sum(opening - closing) / sum(opening) * 100) AS churn_pct
FROM windowed_invoice
GROUP BY billing_city
HAVING sum(opening) > 0
