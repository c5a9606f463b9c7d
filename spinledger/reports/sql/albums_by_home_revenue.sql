WITH at_home AS (
    SELECT *, sum(amount) OVER (PARTITION BY genre_id) AS in_genre
    FROM sale
    WHERE country = 'USA' AND genre_id IS NOT NULL
)
SELECT genre_id, genre.name AS genre, album_id, title AS album, sum(amount)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY sum(amount) DESC, album_id, genre_id) AS rnk
FROM at_home
JOIN album USING (album_id)
LEFT JOIN genre USING (genre_id)
WHERE in_genre = (SELECT max(in_genre) FROM at_home)
GROUP BY genre_id, genre.name, album_id, title
QUALIFY rnk <= 3
