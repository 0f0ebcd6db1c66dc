WITH credits AS (SELECT * FROM film_actors JOIN films USING (film_id)),
records AS (
    SELECT this.film_id, count(earlier.user_rating) AS paths, avg(earlier.user_rating) AS score
    FROM credits this JOIN credits earlier USING (actor_id)
    WHERE earlier.release_date < this.release_date
    GROUP BY this.film_id
)
SELECT film_id, ifnull(paths, 0) AS prior_paths, score AS prior_avg_rating
FROM films LEFT JOIN records USING (film_id)
