WITH marked AS (
    SELECT *, CASE WHEN line_text = '\.' THEN ''
                   ELSE nullif(regexp_extract(line_text, '^COPY public\.([^ ]+) ', 1), '')
              END AS opens
    FROM dump_lines
),
data_lines AS (
    SELECT last_value(opens IGNORE NULLS) OVER (ORDER BY line_no) AS table_name,
           [
               if(field = '\N', NULL, array_to_string([
                   replace(replace(replace(piece, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
                   FOR piece IN string_split(field, '\\')
               ], '\'))
               FOR field IN string_split(line_text, chr(9))
           ] AS f
    FROM marked
    QUALIFY opens IS NULL
),
dumped_users AS (
    SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS first_name, f[3] AS last_name, f[4] AS email,
           try_cast(f[5] AS DATE) AS date_of_birth
    FROM data_lines
    WHERE table_name = 'users' AND len(f) = 5
      AND (f[1] IS NULL) = (id IS NULL)
      AND (f[5] IS NULL) = (date_of_birth IS NULL)
),
dumped_films AS (
    SELECT try_cast(f[1] AS BIGINT) AS film_id, f[2] AS title,
           try_cast(f[3] AS DATE) AS release_date, try_cast(f[4] AS DECIMAL(5, 2)) AS price,
           f[5] AS rating, try_cast(f[6] AS DECIMAL(2, 1)) AS user_rating
    FROM data_lines
    WHERE table_name = 'films' AND len(f) = 6
      AND (f[1] IS NULL) = (film_id IS NULL)
      AND (f[3] IS NULL) = (release_date IS NULL)
      AND (f[4] IS NULL) = (price IS NULL)
      AND (f[6] IS NULL) = (user_rating IS NULL)
),
dumped_film_category AS (
    SELECT try_cast(f[1] AS BIGINT) AS category_id, try_cast(f[2] AS BIGINT) AS film_id,
           f[3] AS category_name
    FROM data_lines
    WHERE table_name = 'film_category' AND len(f) = 3
      AND (f[1] IS NULL) = (category_id IS NULL)
      AND (f[2] IS NULL) = (film_id IS NULL)
),
dumped_actors AS (
    SELECT try_cast(f[1] AS BIGINT) AS actor_id, f[2] AS actor_name
    FROM data_lines
    WHERE table_name = 'actors' AND len(f) = 2
      AND (f[1] IS NULL) = (actor_id IS NULL)
),
dumped_film_actors AS (
    SELECT try_cast(f[1] AS BIGINT) AS film_id, try_cast(f[2] AS BIGINT) AS actor_id
    FROM data_lines
    WHERE table_name = 'film_actors' AND len(f) = 2
      AND (f[1] IS NULL) = (film_id IS NULL)
      AND (f[2] IS NULL) = (actor_id IS NULL)
),
all_keys (table_name, is_current, is_dumped, differs) AS (
    SELECT 'users', count(today.id) > 0, count(dumped.id) > 0,
           bool_or(today IS DISTINCT FROM dumped)
    FROM users today FULL JOIN dumped_users dumped USING (id)
    WHERE id IS NOT NULL
    GROUP BY id
    UNION ALL
    SELECT 'films', count(today.film_id) > 0, count(dumped.film_id) > 0,
           bool_or(today IS DISTINCT FROM dumped)
    FROM films today FULL JOIN dumped_films dumped USING (film_id)
    WHERE film_id IS NOT NULL
    GROUP BY film_id
    UNION ALL
    SELECT 'film_category', count(today.category_id) > 0, count(dumped.category_id) > 0,
           bool_or(today IS DISTINCT FROM dumped)
    FROM film_category today FULL JOIN dumped_film_category dumped USING (category_id)
    WHERE category_id IS NOT NULL
    GROUP BY category_id
    UNION ALL
    SELECT 'actors', count(today.actor_id) > 0, count(dumped.actor_id) > 0,
           bool_or(today IS DISTINCT FROM dumped)
    FROM actors today FULL JOIN dumped_actors dumped USING (actor_id)
    WHERE actor_id IS NOT NULL
    GROUP BY actor_id
    UNION ALL
    SELECT 'film_actors', count(today.film_id) > 0, count(dumped.film_id) > 0,
           bool_or(today IS DISTINCT FROM dumped)
    FROM film_actors today FULL JOIN dumped_film_actors dumped USING (film_id, actor_id)
    WHERE film_id IS NOT NULL AND actor_id IS NOT NULL
    GROUP BY film_id, actor_id
)
SELECT table_name,
       count(*) FILTER (NOT is_dumped) AS added,
       count(*) FILTER (NOT is_current) AS removed,
       count(*) FILTER (is_current AND is_dumped AND differs) AS changed,
       count(*) FILTER (NOT differs) AS unchanged
FROM (SELECT unnest(['users', 'films', 'film_category', 'actors', 'film_actors']) AS table_name)
LEFT JOIN all_keys USING (table_name)
GROUP BY table_name
