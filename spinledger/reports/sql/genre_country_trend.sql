SELECT country, genre_id, genre.name AS genre, date_trunc('month', invoice_date)::DATE AS sale_month,
       sum(amount)::DOUBLE AS revenue
FROM sale
LEFT JOIN genre USING (genre_id)
GROUP BY ALL
