-- Each campaign event once, with a tidy type.
SELECT DISTINCT event_id, ts, customer_id, campaign_id, lower(trim(event_type, ' ')) AS kind
FROM campaign_event
