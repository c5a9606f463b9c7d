SELECT track_id, track.name AS track, artist.name AS artist, genre.name AS genre
FROM track
LEFT JOIN album USING (album_id)
LEFT JOIN artist USING (artist_id)
LEFT JOIN genre USING (genre_id)
