WITH RECURSIVE purchase AS MATERIALIZED (
    SELECT DISTINCT customer_id, invoice_date, genre_id FROM sale WHERE genre_id IS NOT NULL
), everyone AS MATERIALIZED (
    SELECT count(DISTINCT customer_id) AS n_all FROM purchase
), follower AS (
    -- Each follower of a frequent pattern, with the earliest time at which they complete it.
    SELECT [genre_id] AS steps, customer_id, min(invoice_date) AS completed,
           count(*) OVER (PARTITION BY genre_id) AS n, 0::BIGINT AS n_before
    FROM purchase
    GROUP BY genre_id, customer_id
    UNION ALL
    SELECT list_append(steps, genre_id), customer_id, min(invoice_date),
           count(*) OVER (PARTITION BY steps, genre_id), n
    FROM follower
    JOIN purchase USING (customer_id)
    WHERE n >= 10 AND 20 * n >= (SELECT n_all FROM everyone)
      AND invoice_date > completed AND NOT list_contains(steps, genre_id)
    GROUP BY steps, genre_id, customer_id, n
)
SELECT DISTINCT array_to_string(steps, ',') AS genre_ids, len(steps)::INTEGER AS n_steps,
       n AS n_buyers, n / n_all AS support, n / n_before AS confidence
FROM follower, everyone
WHERE len(steps) > 1 AND n >= 10 AND 20 * n >= n_all
