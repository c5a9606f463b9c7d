WITH observed AS (
    SELECT *, unnest(['lapsed', 'reduced']) AS outcome, unnest([lapsed, reduced]) AS is_case
    FROM period_buyer
), place AS (
    SELECT outcome, scope, country, if(scope <> 'country', state, NULL) AS state,
           if(scope = 'city', city, NULL) AS city,
           count(*) AS n_customers, count(*) FILTER (is_case) AS n_cases
    FROM (SELECT *, unnest(['country', 'state', 'city']) AS scope FROM observed)
    GROUP BY ALL
), cells AS (
    SELECT *, n_cases + 0.5::DOUBLE AS a, n_customers - n_cases + 0.5::DOUBLE AS b,
           sum(n_cases) OVER everywhere + 1 - a AS c,
           sum(n_customers - n_cases) OVER everywhere + 1 - b AS d
    FROM place
    WINDOW everywhere AS (PARTITION BY outcome, scope)
)
SELECT outcome, scope, country, state, city, n_customers, n_cases, a * d / (b * c) AS odds_ratio,
       odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_low,
       odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_high
FROM cells
