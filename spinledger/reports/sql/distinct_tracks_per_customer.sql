SELECT customer_id, count(DISTINCT track_id) AS n_tracks
FROM invoice
LEFT JOIN invoice_line USING (invoice_id)
GROUP BY ALL
