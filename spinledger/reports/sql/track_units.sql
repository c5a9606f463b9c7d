SELECT track_id, name AS track, coalesce(sum(quantity), 0)::BIGINT AS units
FROM track
LEFT JOIN invoice_line USING (track_id)
GROUP BY ALL
