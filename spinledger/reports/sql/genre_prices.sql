SELECT genre_id, sum(unit_price)::DOUBLE / count(*) AS avg_listed,
       sum(units * unit_price)::DOUBLE / nullif(sum(units), 0) AS avg_ordered
FROM track
LEFT JOIN (SELECT track_id, sum(quantity)::BIGINT AS units FROM invoice_line GROUP BY ALL) USING (track_id)
GROUP BY genre_id
