SELECT customer_id, track_id, track, sum(quantity)::BIGINT AS units
FROM sale
GROUP BY customer_id, track_id, track
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, track_id) = 1
