WITH categorized AS (
    SELECT DISTINCT category_name, films.* FROM film_category JOIN films USING (film_id)
)
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY user_rating DESC, film_id)::INT
           AS place,
       film_id, title, user_rating
FROM categorized
WHERE user_rating IS NOT NULL
QUALIFY place <= 10
