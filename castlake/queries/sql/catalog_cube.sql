WITH placed AS (
    SELECT film_id, price, (year(release_date) // 10 * 10)::INT AS decade, rating,
           CASE WHEN user_rating >= 4.5 THEN 'Excellent' WHEN user_rating >= 4.0 THEN 'GOOD'
                WHEN user_rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_category
    FROM films
),
films_and_credits AS (
    SELECT *, NULL AS actor_id FROM placed
    UNION ALL
    SELECT placed.*, actor_id
    FROM placed JOIN film_actors USING (film_id) JOIN actors USING (actor_id)
)
SELECT grouping(decade, rating, rating_category)::INT AS rolled_up, decade, rating, rating_category,
       count(DISTINCT film_id) AS film_count, avg(price) FILTER (actor_id IS NULL) AS avg_price,
       count(actor_id) AS credit_count, count(DISTINCT actor_id) AS distinct_actors
FROM films_and_credits
GROUP BY CUBE (decade, rating, rating_category)
HAVING count(*) > 0
