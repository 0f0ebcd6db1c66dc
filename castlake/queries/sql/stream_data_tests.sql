WITH report (column_name, rule, failures) AS (
    SELECT name, 'not_null', value
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE loaded_at)) FROM loaded_films)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'film_id', 'unique', count(*)
    FROM (SELECT film_id FROM loaded_films GROUP BY film_id HAVING count(film_id) > 1)
)
SELECT *, failures = 0 AS passed FROM report
