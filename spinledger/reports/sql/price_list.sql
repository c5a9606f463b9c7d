SELECT track_id, name AS track, unit_price::DOUBLE AS unit_price FROM track
