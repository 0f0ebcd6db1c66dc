WITH loaded AS (SELECT * EXCLUDE loaded_at FROM loaded_films)
SELECT (SELECT count(*) FROM films) AS source_rows,
       (SELECT count(*) FROM loaded) AS dest_rows,
       missing_rows, surplus_rows, missing_rows + surplus_rows = 0 AS matches
FROM (
    SELECT (SELECT count(*) FROM (FROM films EXCEPT ALL FROM loaded)) AS missing_rows,
           (SELECT count(*) FROM (FROM loaded EXCEPT ALL FROM films)) AS surplus_rows
)
