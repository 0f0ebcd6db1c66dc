WITH cells AS (
    UNPIVOT (SELECT DISTINCT * FROM film_inserts)
    ON title, price, rating, user_rating INTO NAME column_name VALUE raw_value
)
SELECT row_id, column_name, raw_value
FROM cells
WHERE CASE WHEN column_name = 'title' THEN length(rtrim(raw_value, ' ')) > 255
           WHEN column_name = 'rating' THEN length(rtrim(raw_value, ' ')) > 10
           WHEN NOT regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN false
           WHEN column_name = 'price' THEN try_cast(trim(raw_value) AS DECIMAL(5, 2)) IS NULL
           ELSE try_cast(trim(raw_value) AS DECIMAL(2, 1)) IS NULL END
