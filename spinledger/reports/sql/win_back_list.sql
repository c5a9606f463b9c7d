SELECT customer_id, first_name || ' ' || last_name AS customer_name, country, last_purchase,
       billed::DOUBLE AS billed
FROM buyer
JOIN store_customer USING (customer_id)
WHERE n_invoices >= 3 AND last_purchase <= (SELECT max(last_purchase) - to_months(3) FROM buyer)
