SELECT discount::DOUBLE AS discount, count(*) AS n_lines, count(employee_id) AS n_assisted,
       100 * count(employee_id) / count(*) AS assisted_pct
FROM invoice_line
GROUP BY ALL
