WITH best_genre AS (
    SELECT genre.genre_id, genre.name AS genre
    FROM sale
    LEFT JOIN genre USING (genre_id)
    WHERE country = 'USA'
    GROUP BY genre.genre_id, genre.name
    QUALIFY sum(amount) = max(sum(amount)) OVER ()
),
eligible AS (
    SELECT DISTINCT genre_id, genre, title
    FROM best_genre JOIN track USING (genre_id) JOIN album USING (album_id)
),
worldwide AS (
    SELECT album_id, sum(quantity * unit_price) AS earned
    FROM invoice_line JOIN track USING (track_id)
    GROUP BY album_id
)
SELECT genre_id, genre, title AS album
FROM eligible
JOIN album USING (title)
LEFT JOIN worldwide USING (album_id)
ORDER BY earned DESC NULLS LAST, title, genre_id, album_id
LIMIT 3
