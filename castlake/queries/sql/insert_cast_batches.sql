WITH RECURSIVE offered AS (SELECT DISTINCT * FROM cast_inserts),
alone AS (
    SELECT batch_id, count(*) AS row_count,
           CASE WHEN bool_or(film_id IS NULL OR actor_id IS NULL) THEN 'null_key'
                WHEN bool_or(film_id NOT IN (SELECT film_id FROM films)) THEN 'unknown_film'
                WHEN bool_or(actor_id NOT IN (SELECT actor_id FROM actors)) THEN 'unknown_actor'
                WHEN count(DISTINCT (film_id, actor_id)) < count(*) THEN 'repeated_in_batch'
                WHEN bool_or(is_stored) THEN 'already_stored'
                ELSE 'admitted' END AS verdict
    FROM offered
    LEFT JOIN (SELECT *, true AS is_stored FROM (SELECT DISTINCT * FROM film_actors)) USING (film_id, actor_id)
    GROUP BY batch_id
),
claims AS (SELECT * FROM offered JOIN alone USING (batch_id) WHERE verdict = 'admitted'),
queue AS (
    SELECT later.batch_id, list(DISTINCT earlier.batch_id) AS rivals,
           row_number() OVER (ORDER BY later.batch_id) AS turn
    FROM claims later JOIN claims earlier USING (film_id, actor_id)
    WHERE earlier.batch_id < later.batch_id
    GROUP BY later.batch_id
),
one_by_one (turn, refused) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT queue.turn, if(list_has_all(refused, rivals), refused, list_append(refused, batch_id))
    FROM one_by_one JOIN queue ON queue.turn = one_by_one.turn + 1
),
outbid AS (SELECT unnest(arg_max(refused, turn)) AS batch_id FROM one_by_one)
SELECT batch_id, row_count,
       if(batch_id IN (SELECT batch_id FROM outbid), 'already_stored', verdict) AS verdict
FROM alone
