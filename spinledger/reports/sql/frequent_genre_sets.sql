WITH RECURSIVE member AS (
    SELECT invoice_id, item, count(DISTINCT invoice_id) OVER () AS n_all
    FROM basket_item
    WHERE item_level = 'genre'
),
held(invoice_id, ids, n_all) AS (
    SELECT invoice_id, [item], n_all FROM member
    UNION ALL
    SELECT invoice_id, list_append(ids, item), member.n_all
    FROM held
    JOIN member USING (invoice_id)
    WHERE item > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, item) >= greatest(10, member.n_all / 1000)
)
SELECT array_to_string(ids, ',') AS genre_ids, len(ids)::INTEGER AS set_size,
       count(*) AS n_baskets, n_baskets / n_all AS support
FROM held
WHERE len(ids) > 1
GROUP BY ids, n_all
