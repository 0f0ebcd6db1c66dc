SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start, change_type,
       count(*) AS change_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS late_count
FROM (SELECT DISTINCT * FROM film_changes)
GROUP BY ALL
