SELECT track_id, track, artist.name AS artist, genre.name AS genre, sum(amount)::DOUBLE AS revenue,
       row_number() OVER (ORDER BY sum(amount) DESC, track_id) AS rnk
FROM sale
LEFT JOIN album USING (album_id)
LEFT JOIN artist USING (artist_id)
LEFT JOIN genre USING (genre_id)
WHERE country = 'USA'
GROUP BY track_id, track, artist.name, genre.name
QUALIFY rnk <= 10
