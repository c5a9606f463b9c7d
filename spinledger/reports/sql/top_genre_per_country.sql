SELECT country, genre_id, genre.name AS genre, sum(amount)::DOUBLE AS revenue
FROM sale
JOIN genre USING (genre_id)
GROUP BY country, genre_id, genre.name
QUALIFY sum(amount) = max(sum(amount)) OVER (PARTITION BY country)
