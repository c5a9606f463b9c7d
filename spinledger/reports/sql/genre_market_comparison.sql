WITH market AS (
    SELECT country = 'USA' AS home, genre_id, sum(amount) AS earned
    FROM sale
    WHERE country IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT home, genre_id, earned::DOUBLE AS revenue,
           (100 * earned)::DOUBLE / nullif(sum(earned) OVER (PARTITION BY home), 0)::DOUBLE AS share,
           dense_rank() OVER (PARTITION BY home ORDER BY earned DESC) AS rnk
    FROM market
)
SELECT genre_id, genre.name AS genre,
       max(revenue) FILTER (home) AS home_revenue,
       max(share) FILTER (home) AS home_share_pct,
       max(rnk) FILTER (home) AS home_rnk,
       max(revenue) FILTER (NOT home) AS abroad_revenue,
       max(share) FILTER (NOT home) AS abroad_share_pct,
       max(rnk) FILTER (NOT home) AS abroad_rnk
FROM placed
LEFT JOIN genre USING (genre_id)
GROUP BY ALL
