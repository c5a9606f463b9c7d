SELECT if(is_long, 'Long-term Customer', 'Short-term Customer') AS segment,
       count(*) AS n_customers,
       sum(n_invoices) / count(*) AS invoices_per_customer,
       coalesce(sum(units), 0) / sum(n_invoices) AS units_per_invoice,
       sum(billed)::DOUBLE AS billed,
       sum(billed)::DOUBLE / count(*) AS billed_per_customer
FROM (SELECT *, tenure > avg(tenure) OVER () AS is_long FROM buyer)
LEFT JOIN (
    SELECT customer_id, sum(quantity) AS units
    FROM invoice_line JOIN invoice USING (invoice_id)
    GROUP BY customer_id
) USING (customer_id)
GROUP BY is_long
