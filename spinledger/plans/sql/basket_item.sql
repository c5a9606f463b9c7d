-- The distinct genre, album and artist ids on each invoice id.
SELECT DISTINCT item_level, invoice_id, item
FROM (
    SELECT invoice_id,
           unnest(['genre', 'album', 'artist']) AS item_level,
           unnest([genre_id, album_id, artist_id]) AS item
    FROM invoice_line
    JOIN track USING (track_id)
    LEFT JOIN album USING (album_id)
)
WHERE item IS NOT NULL
