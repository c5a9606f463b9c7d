SELECT track_id, name AS track, album_id FROM track WHERE composer IS NULL
