SELECT customer_id, last_purchase, n_invoices, billed::DOUBLE AS billed
FROM buyer
QUALIFY last_purchase > max(last_purchase) OVER () - to_months(3)
    AND last_purchase <= max(last_purchase) OVER () - to_months(2)
