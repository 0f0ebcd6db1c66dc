WITH categorized AS (
    SELECT DISTINCT category_name, films.* FROM film_category JOIN films USING (film_id)
),
lists AS (
    SELECT film_id, string_agg(category_name, ',' ORDER BY category_name) AS categories,
           count(*) AS listed
    FROM categorized
    GROUP BY film_id
),
path_means AS (
    SELECT here.film_id, avg(there.user_rating) AS path_mean
    FROM categorized here JOIN categorized there USING (category_name)
    GROUP BY here.film_id
)
SELECT film_id, categories, ifnull(listed, 0) AS category_count,
       ifnull(path_mean, user_rating::DOUBLE) AS avg_category_rating
FROM films LEFT JOIN lists USING (film_id) LEFT JOIN path_means USING (film_id)
