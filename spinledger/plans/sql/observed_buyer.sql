-- Each buyer who came before the last three months, with the days that they are known to have stayed.
SELECT country, last_purchase <= cutoff AS lapsed,
       date_diff('day', first_purchase::DATE, least(last_purchase, cutoff)::DATE)::INTEGER AS days
FROM (
    SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
           max(max(invoice_date)) OVER () - to_months(3) AS cutoff
    FROM invoice
    GROUP BY customer_id
)
LEFT JOIN store_customer USING (customer_id)
WHERE first_purchase <= cutoff
