SELECT event_id, invoice_id, customer_id, campaign_id, ts AS click_ts, invoice_date, total::DOUBLE AS total
FROM reaction
JOIN invoice USING (customer_id)
WHERE kind = 'click' AND invoice_date BETWEEN ts AND ts + to_hours(168)
