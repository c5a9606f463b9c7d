WITH compared AS (
    SELECT campaign_id, name,
           coalesce(sum(total) FILTER (there AND running), 0) AS there_during,
           coalesce(sum(total) FILTER (there AND NOT running), 0) AS there_before,
           coalesce(sum(total) FILTER (NOT there AND running), 0) AS rest_during,
           coalesce(sum(total) FILTER (NOT there AND NOT running), 0) AS rest_before
    FROM (
        SELECT *, billing_country IS NOT DISTINCT FROM country AS there, invoice_date >= start_date AS running
        FROM campaign
        LEFT JOIN invoice
            ON invoice_date >= start_date - (end_date - start_date)::INTEGER AND invoice_date < end_date
    )
    GROUP BY ALL
)
SELECT campaign_id, name, there_during::DOUBLE AS billed_during,
       there_before::DOUBLE * (rest_during::DOUBLE / nullif(rest_before, 0)::DOUBLE) AS expected_billed,
       billed_during - expected_billed AS incremental_billed
FROM compared
