WITH commits AS (SELECT * FROM source_journal WHERE entry_type = 'commit'),
versions AS (
    SELECT * EXCLUDE (txn_id, logged_at)
    FROM source_journal SEMI JOIN commits USING (txn_id)
    WHERE table_name IS NOT NULL
    UNION ALL BY NAME SELECT 'users' AS table_name, * FROM users
    UNION ALL BY NAME SELECT 'films' AS table_name, * FROM films
    UNION ALL BY NAME SELECT 'film_category' AS table_name, * FROM film_category
    UNION ALL BY NAME SELECT 'actors' AS table_name, * FROM actors
    UNION ALL BY NAME SELECT 'film_actors' AS table_name, * FROM film_actors
),
as_read AS (SELECT * EXCLUDE (entry_id, entry_type) FROM versions WHERE entry_id IS NULL),
settled AS (
    SELECT * EXCLUDE (entry_id, entry_type)
    FROM (
        SELECT * FROM versions WHERE entry_id IS NULL
        UNION ALL
        SELECT DISTINCT * FROM versions WHERE entry_id IS NOT NULL
    )
    QUALIFY rank() OVER (
        PARTITION BY table_name, id, category_id, actor_id,
                     if(table_name = 'film_category', NULL, film_id)
        ORDER BY entry_id DESC NULLS LAST
    ) = 1 AND entry_type IS DISTINCT FROM 'delete'
),
outdated AS (FROM as_read EXCEPT ALL FROM settled),
added AS (FROM settled EXCEPT ALL FROM as_read)
SELECT name AS table_name,
       (SELECT max(entry_id) FROM commits) AS as_of_entry_id,
       (SELECT count(*) FROM as_read WHERE table_name = name) AS read_rows,
       (SELECT count(*) FROM settled WHERE table_name = name) AS snapshot_rows,
       (SELECT count(*) FROM outdated WHERE table_name = name) AS outdated_rows,
       (SELECT count(*) FROM added WHERE table_name = name) AS journal_rows
FROM unnest(['users', 'films', 'film_category', 'actors', 'film_actors']) AS names (name)
