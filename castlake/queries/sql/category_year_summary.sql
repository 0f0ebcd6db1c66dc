WITH categorized AS (
    SELECT DISTINCT category_name, films.* FROM film_category JOIN films USING (film_id)
)
SELECT DISTINCT category_name, year(release_date)::INT AS release_year,
       count(*) OVER same_year AS film_count,
       avg(price) OVER same_year AS avg_price,
       avg(user_rating) OVER same_year AS avg_user_rating,
       avg(user_rating) OVER five_years AS moving_avg_rating
FROM categorized
WHERE release_date IS NOT NULL
WINDOW same_year AS (PARTITION BY category_name, year(release_date)),
       five_years AS (PARTITION BY category_name ORDER BY year(release_date) RANGE 4 PRECEDING)
