WITH in_cents AS (
    SELECT genre_id, genre.name AS genre, (100 * sum(amount))::HUGEINT AS part,
           (SELECT nullif(100 * sum(total), 0)::HUGEINT FROM invoice WHERE billing_country = 'USA') AS whole,
           dense_rank() OVER (ORDER BY sum(amount) DESC) AS rnk
    FROM sale
    JOIN genre USING (genre_id)
    WHERE country = 'USA'
    GROUP BY genre_id, genre.name
)
SELECT DISTINCT genre_id, genre, artist.name AS artist,
       sign(part * whole) * ((abs(100000 * part) // abs(whole) + 5) // 10) / 100 AS share_pct, rnk
FROM artist
JOIN album USING (artist_id)
JOIN track USING (album_id)
JOIN in_cents USING (genre_id)
