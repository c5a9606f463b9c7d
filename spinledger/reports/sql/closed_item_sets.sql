WITH RECURSIVE member AS MATERIALIZED (
    SELECT *, count(DISTINCT invoice_id) OVER (PARTITION BY item_level) AS n_all
    FROM basket_item
    WHERE item_level != 'genre'
), holding AS (
    -- Every frequent set with each basket that holds it.
    SELECT item_level, [item] AS items, invoice_id, n_all,
           count(*) OVER (PARTITION BY item_level, item) AS n
    FROM member
    QUALIFY n >= 5
    UNION ALL
    SELECT item_level, list_append(items, item), invoice_id, holding.n_all,
           count(*) OVER (PARTITION BY item_level, items, item) AS n_longer
    FROM holding
    JOIN member USING (item_level, invoice_id)
    WHERE item > items[-1]
    QUALIFY n_longer >= 5
), common_item AS (
    SELECT item_level, items, n, holding.n_all, item
    FROM holding
    JOIN member USING (item_level, invoice_id)
    WHERE len(items) > 1
    GROUP BY ALL
    HAVING count(*) = n
)
SELECT item_level, array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size,
       n AS n_baskets, n / n_all AS support
FROM common_item
GROUP BY item_level, items, n, n_all
HAVING count(*) = len(items)
