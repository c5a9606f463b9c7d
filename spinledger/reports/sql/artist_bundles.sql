WITH RECURSIVE member AS (
    SELECT invoice_id, item, count(*) OVER (PARTITION BY item) AS n_item
    FROM basket_item
    WHERE item_level = 'artist'
),
link AS (
    SELECT a.item AS here, b.item AS there
    FROM member AS a
    JOIN member AS b USING (invoice_id)
    WHERE a.item <> b.item
    GROUP BY a.item, b.item, a.n_item, b.n_item
    HAVING count(*) >= 5 AND 20 * count(*) >= greatest(a.n_item, b.n_item)
),
reach(artist_id, reached) AS (
    SELECT here, here FROM link
    UNION
    SELECT artist_id, there FROM reach JOIN link ON here = reached
)
SELECT artist_id, min(reached) AS bundle_id, count(DISTINCT reached) AS bundle_size
FROM reach
GROUP BY artist_id
