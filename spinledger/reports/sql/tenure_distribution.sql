SELECT tenure::INTEGER AS tenure_months, count(*) AS n_customers, sum(billed)::DOUBLE AS billed
FROM buyer
GROUP BY tenure
