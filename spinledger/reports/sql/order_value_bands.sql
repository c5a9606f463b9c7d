SELECT CASE WHEN total < 2 THEN 'under 2' WHEN total < 5 THEN 'under 5' WHEN total < 10 THEN 'under 10'
            WHEN total < 25 THEN 'under 25' ELSE '25 and over' END AS band,
       count(*) AS n_invoices, sum(total)::DOUBLE AS billed
FROM invoice
GROUP BY band
