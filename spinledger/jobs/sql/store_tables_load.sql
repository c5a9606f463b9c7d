SELECT 'store_customer' AS table_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_keys,
       8 * count(*) - count(customer_id) - count(first_name) - count(last_name) - count(company)
           - count(city) - count(state) - count(country) - count(fax) AS n_null_cells
FROM store_customer
UNION ALL
SELECT 'invoice', count(*), count(DISTINCT invoice_id),
       8 * count(*) - count(invoice_id) - count(customer_id) - count(invoice_date)
           - count(billing_city) - count(billing_state) - count(billing_country) - count(total)
           - count(posted_date)
FROM invoice
UNION ALL
SELECT 'invoice_line', count(*), count(DISTINCT invoice_id),
       5 * count(*) - count(invoice_id) - count(track_id) - count(quantity) - count(employee_id)
           - count(discount)
FROM invoice_line
UNION ALL
SELECT 'track', count(*), count(DISTINCT track_id),
       6 * count(*) - count(track_id) - count(name) - count(album_id) - count(genre_id)
           - count(unit_price) - count(composer)
FROM track
UNION ALL
SELECT 'album', count(*), count(DISTINCT album_id),
       3 * count(*) - count(album_id) - count(title) - count(artist_id)
FROM album
UNION ALL
SELECT 'artist', count(*), count(DISTINCT artist_id),
       2 * count(*) - count(artist_id) - count(name)
FROM artist
UNION ALL
SELECT 'genre', count(*), count(DISTINCT genre_id),
       2 * count(*) - count(genre_id) - count(name)
FROM genre
UNION ALL
SELECT 'employee', count(*), count(DISTINCT employee_id),
       3 * count(*) - count(employee_id) - count(name) - count(reports_to)
FROM employee
