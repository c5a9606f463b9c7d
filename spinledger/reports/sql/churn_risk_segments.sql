WITH spending AS (
    SELECT customer_id,
           sum(total) FILTER (invoice_date > latest - to_months(24)
                              AND invoice_date <= latest - to_months(12)) AS earlier,
           sum(total) FILTER (invoice_date > latest - to_months(12)) AS recent
    FROM (SELECT *, max(invoice_date) OVER () AS latest FROM invoice)
    GROUP BY customer_id
)
SELECT country, count(*) AS n_customers,
       count(*) FILTER (recent IS NULL) AS n_lapsed,
       count(*) FILTER (recent < earlier) AS n_reduced,
       n_customers - n_lapsed - n_reduced AS n_steady,
       100 * (n_lapsed + n_reduced) / n_customers AS risk_pct
FROM spending
LEFT JOIN store_customer USING (customer_id)
WHERE earlier IS NOT NULL
GROUP BY country
