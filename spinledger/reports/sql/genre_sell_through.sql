SELECT genre_id, genre.name AS genre, count(*) AS n_tracks, count(*) FILTER (ordered) AS n_ordered,
       100 * n_ordered / n_tracks AS ordered_pct
FROM (SELECT genre_id, track_id IN (SELECT track_id FROM invoice_line) AS ordered FROM track)
LEFT JOIN genre USING (genre_id)
GROUP BY genre_id, genre.name
