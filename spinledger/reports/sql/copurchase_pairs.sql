WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY item_level, item) AS n_item,
           count(DISTINCT invoice_id) OVER (PARTITION BY item_level) AS n_all
    FROM basket_item
)
SELECT item_level, a.item AS item_a, b.item AS item_b, count(*) AS n_both,
       n_both / a.n_all AS support, n_both / a.n_item AS confidence_ab, n_both / b.n_item AS confidence_ba,
       n_both * a.n_all / (a.n_item * b.n_item) AS lift
FROM member AS a
JOIN member AS b USING (item_level, invoice_id)
WHERE a.item < b.item
GROUP BY item_level, a.item, b.item, a.n_item, b.n_item, a.n_all
HAVING n_both >= 5
