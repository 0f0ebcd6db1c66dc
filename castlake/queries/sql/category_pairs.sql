WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY category_name) AS film_count
    FROM (SELECT DISTINCT film_id, category_name FROM film_category WHERE film_id IS NOT NULL)
)
SELECT a.category_name AS category_a, b.category_name AS category_b, count(*) AS shared_films,
       count(*) * (SELECT count(DISTINCT film_id) FROM links) / (a.film_count * b.film_count)
           AS lift
FROM links a JOIN links b USING (film_id)
WHERE a.category_name < b.category_name
GROUP BY a.category_name, b.category_name, a.film_count, b.film_count
