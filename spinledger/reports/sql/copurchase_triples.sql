SELECT item_level, a.item AS item_a, b.item AS item_b, c.item AS item_c,
       count(*) AS n_baskets, n_baskets / n_all AS support
FROM basket_item AS a
JOIN basket_item AS b USING (item_level, invoice_id)
JOIN basket_item AS c USING (item_level, invoice_id)
JOIN (SELECT item_level, count(DISTINCT invoice_id) AS n_all FROM basket_item GROUP BY ALL) USING (item_level)
WHERE a.item < b.item AND b.item < c.item
GROUP BY item_level, a.item, b.item, c.item, n_all
HAVING n_baskets >= 5
