WITH changes AS (
    SELECT feed, change_id, film_id, received_at, count(*) AS deliveries,
           make_timestamp(epoch_us(changed_at))::DATE AS change_date,
           (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay
    FROM (
        SELECT 'film_changes' AS feed, * FROM film_changes
        UNION ALL BY NAME
        SELECT 'cast_changes' AS feed, * FROM cast_changes
    )
    GROUP BY ALL
)
SELECT feed, change_date, count(*) AS changes, sum(deliveries - 1)::BIGINT AS redelivered,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(delay) AS max_lag,
       count(*) FILTER (EXISTS (
           FROM changes later
           WHERE later.feed = this.feed AND later.film_id = this.film_id
             AND later.change_id > this.change_id AND later.received_at < this.received_at
       )) AS out_of_order
FROM changes this
GROUP BY feed, change_date
