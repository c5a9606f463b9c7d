WITH step AS (
    SELECT scope, place, days, count(*) AS n, count(*) FILTER (lapsed) AS n_lapsed,
           sum(count(*)) OVER (PARTITION BY scope, place ORDER BY days DESC) AS n_at_risk
    FROM (SELECT *, unnest(['all', 'country']) AS scope, unnest([NULL, country]) AS place
          FROM observed_buyer)
    GROUP BY scope, place, days
), curve AS (
    SELECT *, product(1 - n_lapsed / n_at_risk) OVER so_far AS survival,
           sum(n_lapsed / nullif(n_at_risk * (n_at_risk - n_lapsed), 0)) OVER so_far AS greenwood
    FROM step
    WINDOW so_far AS (PARTITION BY scope, place ORDER BY days)
), outlook AS (
    SELECT scope, place, sum(n)::BIGINT AS n_buyers, sum(n_lapsed)::BIGINT AS n_lapsed,
           min(days) FILTER (survival <= 0.5 + 1e-12) AS median_days,
           coalesce(arg_max(survival, days) FILTER (days <= 365), 1) AS share,
           coalesce(arg_max(greenwood, days) FILTER (days <= 365), 0) AS spread,
           max(days) >= 365 OR share = 0 AS is_known
    FROM curve
    GROUP BY scope, place
)
SELECT scope, place AS country, n_buyers, n_lapsed, median_days,
       CASE WHEN is_known THEN share END AS staying,
       CASE WHEN is_known THEN share * sqrt(spread) END AS staying_error
FROM outlook
