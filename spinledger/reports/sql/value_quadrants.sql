SELECT customer_id, tenure::INTEGER AS tenure_months, billed::DOUBLE AS billed,
       if(spends, if(stays, 'loyal high-value', 'high potential'), if(stays, 'at-risk', 'low ROI')) AS quadrant
FROM (
    SELECT *, tenure * count(*) OVER () > sum(tenure) OVER () AS stays,
           billed * count(*) OVER () > sum(billed) OVER () AS spends
    FROM buyer
)
