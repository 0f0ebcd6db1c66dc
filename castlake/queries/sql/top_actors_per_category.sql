WITH categorized AS (
    SELECT DISTINCT category_name, films.* FROM film_category JOIN films USING (film_id)
),
records AS (
    SELECT category_name, actor_id, actor_name, count(user_rating) AS rated_count,
           sum((user_rating * 10)::BIGINT) / (10 * count(user_rating)) AS avg_user_rating
    FROM categorized JOIN (SELECT DISTINCT * FROM film_actors) USING (film_id) JOIN actors USING (actor_id)
    GROUP BY ALL
    HAVING rated_count >= 3
)
SELECT category_name,
       row_number() OVER (
           PARTITION BY category_name ORDER BY avg_user_rating DESC, rated_count DESC, actor_id
       )::INT AS place,
       actor_id, actor_name, rated_count, avg_user_rating
FROM records
QUALIFY place <= 10
