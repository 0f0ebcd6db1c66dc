WITH states AS (
    SELECT film_id, title, user_rating, true AS present, NULL AS state_id, NULL AS since FROM films
    UNION ALL
    SELECT film_id, title, user_rating, change_type <> 'delete', change_id, changed_at
    FROM film_changes
)
SELECT DISTINCT ON (change_id)
       change_id, cast_changes.film_id, actor_id, changed_at,
       ifnull(present, false) AS film_existed,
       CASE WHEN present THEN title END AS title,
       CASE WHEN present THEN user_rating END AS user_rating
FROM cast_changes
LEFT JOIN states ON states.film_id = cast_changes.film_id AND (since > changed_at) IS NOT TRUE
ORDER BY change_id, since DESC NULLS LAST, state_id DESC
