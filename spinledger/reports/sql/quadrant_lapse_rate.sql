WITH earlier AS (
    SELECT min(invoice_date) FILTER (counts) AS since, max(invoice_date) FILTER (counts) AS until,
           sum(total) FILTER (counts) AS spend, bool_and(counts) AS lapsed
    FROM (SELECT *, invoice_date <= max(invoice_date) OVER () - to_months(3) AS counts FROM invoice)
    GROUP BY customer_id
    HAVING bool_or(counts)
), compared AS (
    SELECT *,
           date_diff('month', since, until)
               - (strftime(until, '%d %H:%M:%S.%f') < strftime(since, '%d %H:%M:%S.%f'))::INTEGER AS tenure,
           tenure * count(*) OVER () > sum(tenure) OVER () AS stays,
           spend * count(*) OVER () > sum(spend) OVER () AS spends
    FROM earlier
)
SELECT if(spends, if(stays, 'loyal high-value', 'high potential'), if(stays, 'at-risk', 'low ROI')) AS quadrant,
       count(*) AS n_customers, count(*) FILTER (lapsed) AS n_lapsed,
       100 * n_lapsed / n_customers AS lapse_pct, sum(spend)::DOUBLE AS billed,
       coalesce(sum(spend) FILTER (lapsed), 0)::DOUBLE AS lapsed_billed
FROM compared
GROUP BY quadrant
