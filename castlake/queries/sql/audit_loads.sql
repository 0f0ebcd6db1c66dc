WITH dated AS (
    SELECT film_id, loaded_at, min(loaded_at) OVER (PARTITION BY film_id) AS first_loaded_at
    FROM loaded_films
)
SELECT loaded_at,
       count(*) AS row_count,
       count(DISTINCT film_id) FILTER (loaded_at = first_loaded_at) AS new_films,
       count(DISTINCT film_id) FILTER (loaded_at > first_loaded_at) AS reloaded_films,
       count(film_id) - count(DISTINCT film_id) AS repeated_rows,
       count(*) - count(film_id) AS rows_without_id
FROM dated
GROUP BY loaded_at
