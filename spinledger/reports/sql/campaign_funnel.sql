SELECT campaign_id, count(DISTINCT customer_id) AS n_reached,
       count(DISTINCT customer_id) FILTER (kind = 'click') AS n_clicked,
       count(DISTINCT customer_id) FILTER (kind = 'attend') AS n_attended,
       count(DISTINCT customer_id) FILTER (kind = 'unsubscribe') AS n_unsubscribed
FROM reaction
WHERE campaign_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM store_customer)
GROUP BY campaign_id
