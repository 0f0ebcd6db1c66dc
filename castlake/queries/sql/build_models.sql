SELECT 'films' AS model_name, count(*) AS row_count,
       'film_id,title,release_date,price,rating,user_rating' AS column_names
FROM films
UNION ALL
SELECT 'actors', count(*), 'actor_id,actor_name' FROM actors
UNION ALL
SELECT 'film_actors', count(*), 'film_id,actor_id' FROM film_actors
UNION ALL
SELECT 'specific_movie', count(*), 'film_id,title,release_date,price,rating,user_rating'
FROM films WHERE title = 'Dunkirk'
UNION ALL
SELECT 'film_ratings', count(*),
       'film_id,title,release_date,price,rating,user_rating,'
           || 'rating_category,actors,actor_count,avg_actor_rating'
FROM films
