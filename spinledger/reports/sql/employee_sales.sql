SELECT employee_id, name, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(DISTINCT invoice_id) AS n_invoices, count(DISTINCT customer_id) AS n_buyers,
       dense_rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS rnk
FROM employee
LEFT JOIN sale USING (employee_id)
GROUP BY employee_id, name
