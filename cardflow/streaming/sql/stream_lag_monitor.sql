SELECT arrived_at::DATE AS arrival_date, count(*) AS message_count,
    count(*) FILTER (NOT readable) AS unreadable_count,
    count(moment) AS timed_count,
    count(*) FILTER (lag_seconds < 0) AS early_count,
    count(*) FILTER (lag_seconds > 3600) AS late_1h_count,
    count(*) FILTER (lag_seconds > 86400) AS late_24h_count,
    max(lag_seconds) AS max_lag_seconds
FROM feed
GROUP BY arrival_date
