SELECT invoice_id, customer_id, invoice_date, billing_country AS country, total::DOUBLE AS total,
       store_customer.country AS lives_in
FROM invoice
JOIN store_customer USING (customer_id)
WHERE strip_accents(lower(trim(billing_country, ' '))) <> strip_accents(lower(trim(lives_in, ' ')))
