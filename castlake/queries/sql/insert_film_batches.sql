WITH typed AS (
    SELECT row_id, batch_id, given,
           CASE WHEN length(rtrim(title, ' ')) <= 255 THEN title[:255] END AS title,
           CASE WHEN regexp_full_match(release_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                     AND release_date NOT LIKE '%0000-%'
                THEN try_cast(trim(release_date) AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(trim(price) AS DECIMAL(5, 2)) END AS price,
           CASE WHEN length(rtrim(rating, ' ')) <= 10 THEN rating[:10] END AS rating,
           CASE WHEN regexp_full_match(user_rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN try_cast(trim(user_rating) AS DECIMAL(2, 1)) END AS user_rating
    FROM (SELECT DISTINCT * FROM film_inserts) given
),
judged AS (
    SELECT *,
           CASE WHEN title IS NULL THEN 'title'
                WHEN given.release_date IS NOT NULL AND release_date IS NULL THEN 'release_date'
                WHEN given.price IS NOT NULL AND price IS NULL THEN 'price'
                WHEN given.rating IS NOT NULL AND rating IS NULL THEN 'rating'
                WHEN given.user_rating IS NOT NULL AND (user_rating BETWEEN 1 AND 5) IS NOT TRUE
                THEN 'user_rating' END AS failed_column
    FROM typed
)
SELECT (SELECT ifnull(max(film_id), 0) FROM films)
           + row_number() OVER (ORDER BY batch_id, row_id) AS film_id,
       title, release_date, price, rating, user_rating
FROM judged
WHERE batch_id NOT IN (SELECT batch_id FROM judged WHERE failed_column IS NOT NULL)
