WITH at_home AS (
    SELECT genre_id, artist_id, sum(amount) AS earned,
           sum(sum(amount)) OVER (PARTITION BY genre_id) AS in_genre,
           sum(sum(amount)) OVER () AS overall
    FROM sale
    LEFT JOIN album USING (album_id)
    WHERE country = 'USA'
    GROUP BY genre_id, artist_id
)
SELECT genre_id, genre.name AS genre, (100 * in_genre)::DOUBLE / nullif(overall, 0)::DOUBLE AS share_pct,
       artist_id, artist.name AS artist, earned::DOUBLE AS revenue,
       dense_rank() OVER (PARTITION BY genre_id ORDER BY earned DESC) AS rnk
FROM at_home
LEFT JOIN genre USING (genre_id)
LEFT JOIN artist USING (artist_id)
WHERE artist_id IS NOT NULL
QUALIFY rnk <= 3
