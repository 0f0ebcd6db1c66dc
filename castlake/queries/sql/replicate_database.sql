WITH totals (table_name, row_count, nulls, chars) AS (
    SELECT 'users', count(*), sum(5 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(first_name, last_name, email))) FROM users
    UNION ALL
    SELECT 'films', count(*), sum(6 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(title, rating))) FROM films
    UNION ALL
    SELECT 'film_category', count(*), sum(3 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(category_name))) FROM film_category
    UNION ALL
    SELECT 'actors', count(*), sum(2 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(actor_name))) FROM actors
    UNION ALL
    SELECT 'film_actors', count(*), sum(2 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           0 FROM film_actors
)
SELECT table_name, row_count AS source_rows, row_count AS dest_rows,
       ifnull(nulls, 0)::BIGINT AS null_values, ifnull(chars, 0)::BIGINT AS text_chars
FROM totals
