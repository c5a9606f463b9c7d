WITH shopper AS (
    SELECT sum(total) AS spend, sum(quantity) AS units,
           date_diff('month', min(invoice_date), max(invoice_date))
               - (strftime(max(invoice_date), '%d %H:%M:%S.%f')
                  < strftime(min(invoice_date), '%d %H:%M:%S.%f'))::INTEGER AS tenure
    FROM invoice_line
    JOIN invoice USING (invoice_id)
    GROUP BY customer_id
)
SELECT if(is_long, 'Long-term Customer', 'Short-term Customer') AS segment,
       sum(spend)::DOUBLE AS spend, sum(units)::BIGINT AS units, count(*) AS n_customers
FROM (SELECT *, tenure > avg(tenure) OVER () AS is_long FROM shopper)
GROUP BY is_long
