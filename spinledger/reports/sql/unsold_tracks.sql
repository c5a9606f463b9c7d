SELECT track_id, name AS track, album_id, genre_id FROM track ANTI JOIN invoice_line USING (track_id)
