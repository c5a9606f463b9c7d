SELECT genre_id, sum(quantity * unit_price)::DOUBLE AS list_value,
       coalesce(sum(quantity * unit_price * discount), 0)::DOUBLE AS given_away
FROM invoice_line
JOIN track USING (track_id)
GROUP BY genre_id
