-- Each invoice, marked by the churn period it falls in.
SELECT *,
       (invoice_date >= TIMESTAMP '2017-01-01' AND invoice_date <= TIMESTAMP '2017-03-31')::INTEGER AS opening,
       (invoice_date >= TIMESTAMP '2020-11-01' AND invoice_date <= TIMESTAMP '2020-12-31')::INTEGER AS closing
FROM invoice
