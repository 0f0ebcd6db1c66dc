WITH all_rows (table_name, fields) AS (
    SELECT 'users', [unpack(COLUMNS(*)::VARCHAR)] FROM users
    UNION ALL
    SELECT 'films', [unpack(COLUMNS(*)::VARCHAR)] FROM films
    UNION ALL
    SELECT 'film_category', [unpack(COLUMNS(*)::VARCHAR)] FROM film_category
    UNION ALL
    SELECT 'actors', [unpack(COLUMNS(*)::VARCHAR)] FROM actors
    UNION ALL
    SELECT 'film_actors', [unpack(COLUMNS(*)::VARCHAR)] FROM film_actors
)
SELECT table_name,
       array_to_string([
           ifnull(replace(replace(replace(replace(
               field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
           FOR field IN fields
       ], chr(9)) AS line_text
FROM all_rows
