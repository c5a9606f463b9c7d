SELECT country, city, track_id, track, sum(amount)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY country, city ORDER BY sum(amount) DESC) AS rnk
FROM sale
GROUP BY country, city, track_id, track
QUALIFY rnk <= 3
