SELECT *
FROM (
    SELECT 'store_customer' AS table_name, min(customer_id) AS first_id, count(*) AS n_rows
    FROM store_customer GROUP BY first_name, last_name, company, city, state, country, fax
    UNION ALL
    SELECT 'invoice', min(invoice_id), count(*)
    FROM invoice
    GROUP BY customer_id, invoice_date, billing_city, billing_state, billing_country, total, posted_date
    UNION ALL
    SELECT 'invoice_line', invoice_id, count(*)
    FROM invoice_line GROUP BY invoice_id, track_id, quantity, employee_id, discount
    UNION ALL
    SELECT 'track', min(track_id), count(*) FROM track GROUP BY name, album_id, genre_id, unit_price, composer
    UNION ALL
    SELECT 'album', min(album_id), count(*) FROM album GROUP BY title, artist_id
    UNION ALL
    SELECT 'artist', min(artist_id), count(*) FROM artist GROUP BY name
    UNION ALL
    SELECT 'genre', min(genre_id), count(*) FROM genre GROUP BY name
    UNION ALL
    SELECT 'employee', min(employee_id), count(*) FROM employee GROUP BY name, reports_to
)
WHERE n_rows > 1
