SELECT artist_id, artist.name AS artist, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT customer_id) AS n_buyers,
       dense_rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS rnk
FROM artist
LEFT JOIN album USING (artist_id)
LEFT JOIN sale USING (album_id)
GROUP BY artist_id, artist.name
