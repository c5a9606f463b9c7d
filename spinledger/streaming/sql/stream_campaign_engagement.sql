SELECT campaign_id, ts::DATE AS event_day, count(*) AS n_events,
       count(*) FILTER (kind = 'view') AS n_views, count(*) FILTER (kind = 'click') AS n_clicks,
       count(*) FILTER (kind = 'attend') AS n_attends, n_clicks / nullif(n_views, 0) AS ctr
FROM reaction
GROUP BY campaign_id, event_day
