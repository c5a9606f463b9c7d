WITH valued AS (
    SELECT customer_id,
           if(spends, if(stays, 'loyal high-value', 'high potential'), if(stays, 'at-risk', 'low ROI')) AS quadrant,
           billed::DOUBLE AS billed,
           billed::DOUBLE + (12 * billed)::DOUBLE / greatest(tenure, 1) AS lifetime_value
    FROM (
        SELECT *, tenure * count(*) OVER () > sum(tenure) OVER () AS stays,
               billed * count(*) OVER () > sum(billed) OVER () AS spends
        FROM buyer
    )
)
SELECT *, avg(lifetime_value) OVER (PARTITION BY quadrant) AS quadrant_avg_value FROM valued
