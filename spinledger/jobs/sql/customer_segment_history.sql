WITH closed AS (
    SELECT customer_id, (opens + to_months(3))::DATE AS valid_from, min(invoice_date) AS since,
           max(invoice_date) AS until, sum(total) AS spend, until >= opens AS active
    FROM (SELECT DISTINCT date_trunc('quarter', invoice_date) AS opens FROM invoice)
    JOIN invoice ON invoice_date < opens + to_months(3)
    GROUP BY customer_id, opens
), compared AS (
    SELECT *,
           date_diff('month', since, until)
               - (strftime(until, '%d %H:%M:%S.%f') < strftime(since, '%d %H:%M:%S.%f'))::INTEGER AS tenure,
           tenure * count(*) OVER peers > sum(tenure) OVER peers AS stays,
           spend * count(*) OVER peers > sum(spend) OVER peers AS spends
    FROM closed
    WINDOW peers AS (PARTITION BY valid_from)
), changes AS (
    SELECT * FROM compared
    QUALIFY [stays, spends, active] IS DISTINCT FROM
            lag([stays, spends, active]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       if(spends, if(stays, 'loyal high-value', 'high potential'), if(stays, 'at-risk', 'low ROI')) AS quadrant,
       active
FROM changes
