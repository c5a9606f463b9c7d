SELECT genre.genre_id, genre.name AS genre, sum(amount)::DOUBLE AS revenue
FROM sale
LEFT JOIN genre USING (genre_id)
WHERE country <> 'USA'
GROUP BY ALL
