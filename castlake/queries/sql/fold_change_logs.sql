WITH changes AS (
    SELECT 'film_changes' AS feed, change_id, film_id, NULL::BIGINT AS actor_id, change_type,
           received_at
    FROM film_changes
    UNION
    SELECT 'cast_changes', change_id, film_id, actor_id, change_type, received_at FROM cast_changes
),
judged AS (
    SELECT *,
           max(change_id) FILTER (epoch(received_at) < epoch(TIMESTAMP '2026-03-22'))
               OVER (PARTITION BY feed, film_id, actor_id) AS folded_id,
           row_number() OVER (PARTITION BY feed, film_id, actor_id ORDER BY change_id) - 1 AS earlier
    FROM changes
)
SELECT feed, change_id, film_id, actor_id, change_type,
       if(change_id = folded_id, 'folded', 'pending') AS state,
       if(change_id = folded_id, earlier, 0) AS expired_changes
FROM judged
WHERE folded_id IS NULL OR change_id >= folded_id
