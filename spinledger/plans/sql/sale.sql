-- Each invoice line whose invoice and track exist, with its catalogue value.
SELECT invoice_id, customer_id, invoice_date, total,
       billing_country AS country, billing_state AS state, billing_city AS city,
       track_id, track.name AS track, album_id, genre_id, unit_price,
       employee_id, discount, quantity, quantity * unit_price::DECIMAL(24, 2) AS amount
FROM invoice_line
JOIN invoice USING (invoice_id)
JOIN track USING (track_id)
