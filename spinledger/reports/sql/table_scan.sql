SELECT invoice_id, track_id, quantity, employee_id, discount FROM invoice_line
