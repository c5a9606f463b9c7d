SELECT album_id, title, artist_id, release_year
FROM album
LEFT JOIN (
    SELECT album_id, try_cast(year_text AS INTEGER) AS release_year
    FROM album_release
    WHERE regexp_full_match(year_text, ' *[0-9]{4} *')
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY reported_at DESC, release_year DESC) = 1
) USING (album_id)
