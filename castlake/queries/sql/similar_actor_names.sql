WITH names AS (
    SELECT lower(trim(regexp_replace(actor_name, ' +', ' ', 'g'), ' ')) AS name,
           min(actor_id) AS actor_id
    FROM actors
    WHERE name <> ''
    GROUP BY name
)
SELECT a.name AS name_a, b.name AS name_b, a.actor_id AS actor_id_a, b.actor_id AS actor_id_b
FROM names a JOIN names b ON a.name < b.name
-- DuckDB's levenshtein counts bytes, so it only narrows the search.
WHERE abs(length(a.name) - length(b.name)) <= 1
  AND CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or([
      a.name[:same] = b.name[:same]
          AND right(a.name, greatest(length(a.name), length(b.name)) - same - 1)
            = right(b.name, greatest(length(a.name), length(b.name)) - same - 1)
      FOR same IN range(greatest(length(a.name), length(b.name)))
  ]) END
