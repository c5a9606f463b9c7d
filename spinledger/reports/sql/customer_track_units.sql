SELECT first_name, last_name, track.name AS track, sum(quantity)::BIGINT AS units
FROM store_customer
LEFT JOIN invoice USING (customer_id)
LEFT JOIN invoice_line USING (invoice_id)
LEFT JOIN track USING (track_id)
GROUP BY ALL
