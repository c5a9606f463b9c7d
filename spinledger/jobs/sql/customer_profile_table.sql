WITH breadth AS (
    SELECT customer_id, count(DISTINCT track_id) AS n_tracks, count(DISTINCT genre_id) AS n_genres
    FROM sale
    GROUP BY customer_id
),
favourite AS (
    SELECT customer_id, genre_id AS top_genre_id
    FROM sale
    WHERE genre_id IS NOT NULL
    GROUP BY customer_id, genre_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, genre_id) = 1
)
SELECT customer_id, country, coalesce(n_invoices, 0) AS n_invoices, coalesce(billed, 0)::DOUBLE AS billed,
       first_purchase, last_purchase, coalesce(n_tracks, 0) AS n_tracks, coalesce(n_genres, 0) AS n_genres,
       top_genre_id,
       coalesce(last_purchase <= (SELECT max(last_purchase) - to_months(3) FROM buyer), true) AS inactive
FROM store_customer
LEFT JOIN buyer USING (customer_id)
LEFT JOIN breadth USING (customer_id)
LEFT JOIN favourite USING (customer_id)
