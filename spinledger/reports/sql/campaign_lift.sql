WITH compared AS (
    SELECT campaign_id, name, channel,
           coalesce(sum(total) FILTER (invoice_date >= start_date), 0) AS during,
           coalesce(sum(total) FILTER (invoice_date < start_date), 0) AS earlier
    FROM campaign
    LEFT JOIN invoice
        ON billing_country = country
        AND invoice_date >= start_date - (end_date - start_date)::INTEGER
        AND invoice_date < end_date
    GROUP BY ALL
)
SELECT campaign_id, name, channel, during::DOUBLE AS billed_during, earlier::DOUBLE AS billed_before,
       (during - earlier)::DOUBLE AS lift,
       (100 * (during - earlier))::DOUBLE / nullif(earlier, 0)::DOUBLE AS lift_pct,
       dense_rank() OVER (ORDER BY during - earlier DESC) AS rnk
FROM compared
