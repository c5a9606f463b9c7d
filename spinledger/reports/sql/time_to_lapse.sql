WITH member AS (
    SELECT 'country' AS scope, country, lapsed, days FROM observed_buyer
    UNION ALL
    SELECT 'all', NULL, lapsed, days FROM observed_buyer
), step AS (
    -- Every segment at every tenure that occurs anywhere.
    SELECT scope, country, tenure_days, count(*) FILTER (days >= tenure_days) AS n_at_risk,
           count(*) FILTER (days = tenure_days AND lapsed) AS n_lapsed,
           count(*) FILTER (days = tenure_days AND NOT lapsed) AS n_censored
    FROM member, (SELECT DISTINCT days AS tenure_days FROM observed_buyer)
    GROUP BY ALL
), term AS (
    SELECT own.*, own.n_lapsed - pooled.n_lapsed * own.n_at_risk / pooled.n_at_risk AS excess,
           pooled.n_lapsed * (pooled.n_at_risk - pooled.n_lapsed) / nullif(pooled.n_at_risk - 1, 0)
               * own.n_at_risk * (pooled.n_at_risk - own.n_at_risk) / pooled.n_at_risk ** 2 AS variance
    FROM step AS own
    JOIN step AS pooled ON pooled.scope = 'all' AND pooled.tenure_days = own.tenure_days
)
SELECT scope, country, tenure_days, n_at_risk, n_lapsed, n_censored,
       product(1 - n_lapsed / n_at_risk) OVER (segment ORDER BY tenure_days) AS survival,
       (sum(excess) OVER segment) ** 2 / nullif(sum(variance) OVER segment, 0) AS log_rank
FROM term
WINDOW segment AS (PARTITION BY scope, country)
QUALIFY n_lapsed + n_censored > 0
