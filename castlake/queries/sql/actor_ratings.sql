SELECT actor_id, actor_name, count(film_id) AS film_count, count(user_rating) AS rated_count,
       avg(user_rating) AS avg_user_rating,
       min(release_date) AS first_release, max(release_date) AS last_release,
       first(film_id ORDER BY user_rating DESC, film_id) FILTER (user_rating IS NOT NULL)
           AS best_film_id
FROM actors LEFT JOIN (film_actors JOIN films USING (film_id)) USING (actor_id)
GROUP BY actor_id, actor_name
