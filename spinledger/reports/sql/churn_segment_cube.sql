WITH described AS (
    SELECT *, n_earlier * count(*) OVER () > sum(n_earlier) OVER () AS orders_more,
           earlier * count(*) OVER () > sum(earlier) OVER () AS spends_more
    FROM period_buyer
), repeated AS (
    SELECT *, list_filter(['country', 'business', 'frequent', 'high_spend'],
                          lambda name, place: (subset >> (place - 1)) & 1 = 1) AS used
    FROM (SELECT *, unnest(range(16)) AS subset FROM described)
)
SELECT coalesce(nullif(array_to_string(used, ','), ''), 'none') AS traits,
       if('country' IN used, country, NULL) AS country,
       if('business' IN used, company IS NOT NULL, NULL) AS business,
       if('frequent' IN used, orders_more, NULL) AS frequent,
       if('high_spend' IN used, spends_more, NULL) AS high_spend,
       count(*) AS n_customers, count(*) FILTER (lapsed) AS n_lapsed,
       count(*) FILTER (reduced) AS n_reduced, 100 * (n_lapsed + n_reduced) / n_customers AS risk_pct
FROM repeated
GROUP BY 1, 2, 3, 4, 5
