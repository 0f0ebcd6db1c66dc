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
totals (table_name, row_count, nulls, chars) AS (
    SELECT 'users', count(*), sum(5 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(first_name, last_name, email))) FROM dumped_users
    UNION ALL
    SELECT 'films', count(*), sum(6 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(title, rating))) FROM dumped_films
    UNION ALL
    SELECT 'film_category', count(*), sum(3 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(category_name))) FROM dumped_film_category
    UNION ALL
    SELECT 'actors', count(*), sum(2 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           sum(length(concat(actor_name))) FROM dumped_actors
    UNION ALL
    SELECT 'film_actors', count(*), sum(2 - list_count([unpack(COLUMNS(*)::VARCHAR)])),
           0 FROM dumped_film_actors
),
line_counts AS (SELECT table_name, count(*) AS line_count FROM data_lines GROUP BY table_name)
SELECT table_name, row_count AS loaded_rows, ifnull(line_count, 0) - row_count AS rejected_lines,
       ifnull(nulls, 0)::BIGINT AS null_values, ifnull(chars, 0)::BIGINT AS text_chars
FROM totals LEFT JOIN line_counts USING (table_name)
