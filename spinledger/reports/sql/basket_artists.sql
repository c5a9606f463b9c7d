SELECT invoice_id, count(item) OVER (PARTITION BY invoice_id) AS n_items, item
FROM (
    SELECT DISTINCT invoice_id, artist.name AS item
    FROM invoice_line
    LEFT JOIN track USING (track_id) LEFT JOIN album USING (album_id) LEFT JOIN artist USING (artist_id)
)
QUALIFY n_items > 1
