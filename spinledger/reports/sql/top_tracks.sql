SELECT track, artist.name AS artist, genre.name AS genre
FROM sale
LEFT JOIN album USING (album_id)
LEFT JOIN artist USING (artist_id)
LEFT JOIN genre USING (genre_id)
WHERE country = 'USA'
GROUP BY track, artist.name, genre.name
QUALIFY row_number() OVER (
    ORDER BY sum(total) DESC, track, artist.name NULLS FIRST, genre.name NULLS FIRST) <= 10
