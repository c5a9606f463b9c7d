SELECT sum(opening - closing) / nullif(sum(opening), 0) * 100 AS churn_pct FROM windowed_invoice
