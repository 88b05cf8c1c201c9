SELECT user_id,
       max(ts) FILTER (event_type = 'signup') AS signup_at,
       max(ts) FILTER (event_type = 'view') AS view_at,
       max(ts) FILTER (event_type = 'click') AS click_at,
       max(ts) FILTER (event_type = 'purchase') AS purchase_at,
       max(ts) FILTER (event_type = 'error') AS error_at,
       max(value) FILTER (event_type = 'purchase') AS max_purchase_value
FROM events
GROUP BY ALL
