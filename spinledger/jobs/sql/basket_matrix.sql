WITH mixed AS (
    SELECT invoice_id, list(DISTINCT genre_id) AS held,
           (SELECT list(genre_id ORDER BY genre_id) FROM genre) AS every_genre
    FROM invoice_line
    JOIN track USING (track_id)
    JOIN genre USING (genre_id)
    GROUP BY invoice_id
)
SELECT invoice_id, len(held) AS n_genres,
       array_to_string([list_contains(held, id)::INTEGER FOR id IN every_genre], '') AS flags
FROM mixed
WHERE len(held) > 1
