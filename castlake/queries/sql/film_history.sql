WITH states AS (
    SELECT *, true AS present, NULL AS change_id, NULL AS changed_at FROM films
    UNION
    SELECT film_id, title, release_date, price, rating, user_rating, change_type <> 'delete',
           change_id, changed_at
    FROM film_changes
),
remaining AS (
    SELECT *, CASE WHEN present THEN (title, release_date, price, rating, user_rating) END AS state
    FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST)
)
SELECT film_id, count(*) FILTER (present) OVER in_order AS version,
       title, release_date, price, rating, user_rating,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM remaining
WINDOW in_order AS (PARTITION BY film_id ORDER BY change_id NULLS FIRST)
QUALIFY present
