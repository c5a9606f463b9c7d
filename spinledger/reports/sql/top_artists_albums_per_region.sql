WITH credited AS (
    SELECT 'album' AS item_level, country, album_id AS item_id, title AS item, amount
    FROM sale JOIN album USING (album_id)
    UNION ALL
    SELECT 'artist', country, artist_id, artist.name, amount
    FROM sale JOIN album USING (album_id) JOIN artist USING (artist_id)
)
SELECT item_level, country, item_id, item, sum(amount)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY item_level, country ORDER BY sum(amount) DESC) AS rnk
FROM credited
GROUP BY item_level, country, item_id, item
QUALIFY rnk <= 3
