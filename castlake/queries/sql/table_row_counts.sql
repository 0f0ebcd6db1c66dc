SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'films', count(*) FROM films
UNION ALL SELECT 'film_category', count(*) FROM film_category
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'film_actors', count(*) FROM film_actors
