SELECT country, genre_id, sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM sale
GROUP BY ALL
