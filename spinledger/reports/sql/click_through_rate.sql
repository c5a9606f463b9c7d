SELECT *, ctr - lag(ctr) OVER (ORDER BY event_day) AS ctr_change
FROM (
    SELECT ts::DATE AS event_day, count(*) FILTER (kind = 'view') AS n_views,
           count(*) FILTER (kind = 'click') AS n_clicks, n_clicks / nullif(n_views, 0) AS ctr
    FROM reaction
    JOIN campaign USING (campaign_id)
    WHERE channel = 'email' AND kind IN ('view', 'click')
    GROUP BY event_day
)
