WITH purchase AS (
    SELECT *, invoice_date > lag(invoice_date) OVER (
                  PARTITION BY customer_id ORDER BY invoice_date, invoice_id) + to_days(180) AS comeback
    FROM invoice
)
SELECT campaign.campaign_id,
       count(DISTINCT purchase.customer_id) AS n_buyers,
       count(DISTINCT purchase.customer_id) FILTER (comeback) AS n_reactivated,
       count(DISTINCT purchase.customer_id) FILTER (comeback AND ts <= invoice_date) AS n_attended
FROM campaign
LEFT JOIN purchase ON billing_country = country AND invoice_date >= start_date AND invoice_date < end_date
LEFT JOIN reaction
    ON kind = 'attend' AND reaction.campaign_id = campaign.campaign_id
    AND reaction.customer_id = purchase.customer_id
GROUP BY ALL
