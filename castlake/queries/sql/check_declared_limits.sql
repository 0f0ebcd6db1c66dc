WITH results (table_name, column_name, rule, failures) AS (
    SELECT 'users', 'first_name', 'max_length', count(*) FROM users WHERE length(first_name) > 50
    UNION ALL
    SELECT 'users', 'last_name', 'max_length', count(*) FROM users WHERE length(last_name) > 50
    UNION ALL
    SELECT 'users', 'email', 'max_length', count(*) FROM users WHERE length(email) > 100
    UNION ALL
    SELECT 'films', 'title', 'max_length', count(*) FROM films WHERE length(title) > 255
    UNION ALL
    SELECT 'films', 'rating', 'max_length', count(*) FROM films WHERE length(rating) > 10
    UNION ALL
    SELECT 'films', 'rating', 'accepted_values', count(*)
    FROM films WHERE rating NOT IN ('ALL', '7+', '12+', '16+', '18+')
    UNION ALL
    SELECT 'films', 'user_rating', 'range', count(*)
    FROM films WHERE user_rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'film_category', 'category_name', 'max_length', count(*)
    FROM film_category WHERE length(category_name) > 50
    UNION ALL
    SELECT 'film_category', 'film_id', 'foreign_key', count(film_id)
    FROM film_category ANTI JOIN films USING (film_id)
    UNION ALL
    SELECT 'actors', 'actor_name', 'max_length', count(*) FROM actors WHERE length(actor_name) > 255
    UNION ALL
    SELECT 'film_actors', 'film_id', 'foreign_key', count(film_id)
    FROM film_actors ANTI JOIN films USING (film_id)
    UNION ALL
    SELECT 'film_actors', 'actor_id', 'foreign_key', count(actor_id)
    FROM film_actors ANTI JOIN actors USING (actor_id)
)
SELECT *, failures = 0 AS passed FROM results
