WITH pointer(table_name, column_name, id, found) AS (
    SELECT 'invoice', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM store_customer) FROM invoice
    UNION ALL SELECT 'invoice_line', 'invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM invoice) FROM invoice_line
    UNION ALL SELECT 'invoice_line', 'track_id', track_id, track_id IN (SELECT track_id FROM track) FROM invoice_line
    UNION ALL SELECT 'invoice_line', 'employee_id', employee_id, employee_id IN (SELECT employee_id FROM employee) FROM invoice_line
    UNION ALL SELECT 'track', 'album_id', album_id, album_id IN (SELECT album_id FROM album) FROM track
    UNION ALL SELECT 'track', 'genre_id', genre_id, genre_id IN (SELECT genre_id FROM genre) FROM track
    UNION ALL SELECT 'album', 'artist_id', artist_id, artist_id IN (SELECT artist_id FROM artist) FROM album
    UNION ALL SELECT 'employee', 'reports_to', reports_to, reports_to IN (SELECT employee_id FROM employee) FROM employee
),
audited(table_name, column_name) AS (
    VALUES ('invoice', 'customer_id'), ('invoice_line', 'invoice_id'), ('invoice_line', 'track_id'),
           ('invoice_line', 'employee_id'), ('track', 'album_id'), ('track', 'genre_id'),
           ('album', 'artist_id'), ('employee', 'reports_to')
)
SELECT audited.table_name, audited.column_name,
       count(pointer.table_name) AS n_rows,
       count(pointer.table_name) - count(id) AS n_null,
       count(id) FILTER (NOT found) AS n_broken,
       count(DISTINCT id) FILTER (NOT found) AS n_broken_ids
FROM audited
LEFT JOIN pointer USING (table_name, column_name)
GROUP BY ALL
