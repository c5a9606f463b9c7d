SELECT customer_id, n_invoices, billed::DOUBLE / n_invoices AS avg_total FROM buyer
