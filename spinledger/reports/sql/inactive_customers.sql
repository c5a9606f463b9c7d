SELECT first_name || ' ' || last_name AS customer_name
FROM store_customer
WHERE customer_id NOT IN (
    SELECT customer_id FROM buyer QUALIFY last_purchase > max(last_purchase) OVER () - to_months(3)
)
