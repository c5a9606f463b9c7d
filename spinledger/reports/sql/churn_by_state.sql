SELECT billing_state AS state,
       if(billing_state IS NULL, 100, sum(opening - closing) / sum(opening) * 100) AS churn_pct
FROM windowed_invoice
GROUP BY billing_state
HAVING sum(opening) > 0
