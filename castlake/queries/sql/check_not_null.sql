SELECT 'film_id' AS column_name, * FROM loaded_films WHERE film_id IS NULL
UNION ALL SELECT 'title', * FROM loaded_films WHERE title IS NULL
UNION ALL SELECT 'release_date', * FROM loaded_films WHERE release_date IS NULL
UNION ALL SELECT 'price', * FROM loaded_films WHERE price IS NULL
UNION ALL SELECT 'rating', * FROM loaded_films WHERE rating IS NULL
UNION ALL SELECT 'user_rating', * FROM loaded_films WHERE user_rating IS NULL
