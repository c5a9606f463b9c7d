SELECT item_level, a.item AS item_id, b.item AS companion_id, count(*) AS n_both,
       n_both / n_item AS confidence,
       row_number() OVER (PARTITION BY item_level, a.item ORDER BY count(*) DESC, b.item) AS rnk
FROM (SELECT *, count(*) OVER (PARTITION BY item_level, item) AS n_item FROM basket_item) AS a
JOIN basket_item AS b USING (item_level, invoice_id)
WHERE a.item <> b.item
GROUP BY item_level, a.item, b.item, n_item
QUALIFY rnk <= 3
