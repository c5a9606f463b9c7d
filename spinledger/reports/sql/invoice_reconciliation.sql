SELECT invoice_id, total::DOUBLE AS total, worth::DOUBLE AS revenue,
       (total - worth)::DOUBLE AS difference, reason
FROM (
    SELECT invoice_id, total, coalesce(sum(quantity * unit_price), 0) AS worth,
           CASE WHEN count(quantity) = 0 THEN 'no_lines'
                WHEN count(unit_price) < count(quantity) THEN 'unknown_track'
                WHEN max(discount) > 0 THEN 'discount'
                ELSE 'other' END AS reason
    FROM invoice
    LEFT JOIN invoice_line USING (invoice_id)
    LEFT JOIN track USING (track_id)
    GROUP BY invoice_id, total
)
WHERE total <> worth
