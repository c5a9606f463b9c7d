WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_level ORDER BY item) - 1 AS place,
           count(*) OVER (PARTITION BY item_level) AS n_columns
    FROM (
        SELECT 'album' AS item_level, album_id AS item FROM album
        UNION ALL
        SELECT 'artist', artist_id FROM artist
    )
)
SELECT item_level, invoice_id, count(*) AS n_items, n_columns,
       string_agg(place::VARCHAR, ',' ORDER BY place) AS positions
FROM basket_item
JOIN numbered USING (item_level, item)
GROUP BY item_level, invoice_id, n_columns
HAVING count(*) > 1
