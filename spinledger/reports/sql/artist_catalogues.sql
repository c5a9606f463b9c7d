SELECT artist_id, count(track_id) AS n_tracks, count(DISTINCT album_id) AS n_albums,
       count(DISTINCT genre_id) AS n_genres
FROM artist
LEFT JOIN album USING (artist_id)
LEFT JOIN track USING (album_id)
GROUP BY artist_id
