SELECT film_id, min(film_id) OVER alike AS kept_film_id, count(*) OVER alike AS group_size
FROM (SELECT *, lower(trim(regexp_replace(title, ' +', ' ', 'g'), ' ')) AS cleaned FROM films)
WHERE cleaned <> '' AND release_date IS NOT NULL
WINDOW alike AS (PARTITION BY cleaned, release_date)
QUALIFY group_size > 1
