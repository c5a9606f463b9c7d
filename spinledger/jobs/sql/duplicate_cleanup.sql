WITH account AS (
    SELECT customer_id, min(customer_id) OVER (
        PARTITION BY first_name, last_name, company, city, state, country, fax
    ) AS kept_id
    FROM store_customer
), moved AS (
    SELECT invoice.*, coalesce(kept_id, customer_id) AS kept_id,
           invoice_id IN (SELECT invoice_id FROM invoice_line) AS has_lines
    FROM invoice
    LEFT JOIN account USING (customer_id)
), judged AS (
    SELECT kept_id, total, NOT has_lines AND (
        bool_or(has_lines) OVER equal OR invoice_id > min(invoice_id) OVER equal
    ) AS removed
    FROM moved
    WINDOW equal AS (PARTITION BY kept_id, invoice_date, billing_city, billing_state,
                                  billing_country, total, posted_date)
    UNION ALL
    SELECT kept_id, NULL, NULL FROM account
)
SELECT kept_id AS customer_id, count(*) FILTER (removed IS NULL) AS n_accounts,
       count(*) FILTER (NOT removed) AS n_invoices,
       coalesce(sum(total) FILTER (NOT removed), 0)::DOUBLE AS billed,
       count(*) FILTER (removed) AS n_removed,
       coalesce(sum(total) FILTER (removed), 0)::DOUBLE AS removed_billed
FROM judged
GROUP BY kept_id
