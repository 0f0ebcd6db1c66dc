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
)
SELECT row_id, title, release_date, price, rating, user_rating,
       concat_ws(
           ',',
           if(given.title IS NOT NULL AND title IS NULL, 'title', NULL),
           if(given.release_date IS NOT NULL AND release_date IS NULL, 'release_date', NULL),
           if(given.price IS NOT NULL AND price IS NULL, 'price', NULL),
           if(given.rating IS NOT NULL AND rating IS NULL, 'rating', NULL),
           if(given.user_rating IS NOT NULL AND user_rating IS NULL, 'user_rating', NULL)
       ) AS failed_columns
FROM typed
