SELECT * FROM loaded_films WHERE user_rating < 1 OR user_rating > 5
