SELECT (SELECT count(*) FROM store_customer) AS n_customers,
       (SELECT count(*) FROM invoice) AS n_invoices,
       (SELECT count(*) FROM invoice_line) AS n_lines,
       (SELECT count(*) FROM track) AS n_tracks,
       (SELECT count(*) FROM album) AS n_albums,
       (SELECT count(*) FROM artist) AS n_artists
