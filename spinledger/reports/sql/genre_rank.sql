SELECT any_value(genre.name) AS genre, sum(amount)::DOUBLE AS revenue,
       dense_rank() OVER (ORDER BY sum(amount) DESC) AS rnk
FROM sale
LEFT JOIN genre USING (genre_id)
WHERE country = 'USA'
GROUP BY genre_id
