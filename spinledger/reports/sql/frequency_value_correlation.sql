SELECT count(*) AS n_customers,
       nullif(corr(n_invoices, billed::DOUBLE / n_invoices), 'NaN'::DOUBLE) AS correlation
FROM buyer
