WITH sold AS (
    SELECT invoice_id, track_id, customer_id, country, invoice_date, total, album_id, genre_id, track,
           sum(quantity) AS units, sum(amount) AS amount
    FROM sale
    GROUP BY ALL
)
SELECT invoice_id, track_id, customer_id, country,
       date_trunc('month', invoice_date)::DATE AS sale_month, album_id, artist_id, genre_id, track,
       album.title AS album, artist.name AS artist, genre.name AS genre, units::BIGINT AS units,
       amount::DOUBLE AS revenue,
       if(sum(amount) OVER own = 0, total::DOUBLE / count(*) OVER own,
          total::DOUBLE * amount::DOUBLE / (sum(amount) OVER own)::DOUBLE) AS billed
FROM sold
LEFT JOIN album USING (album_id)
LEFT JOIN artist USING (artist_id)
LEFT JOIN genre USING (genre_id)
WINDOW own AS (PARTITION BY invoice_id)
