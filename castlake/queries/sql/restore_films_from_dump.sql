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
)
SELECT * FROM dumped_films
