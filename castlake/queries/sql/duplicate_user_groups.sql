WITH RECURSIVE cleaned AS (
    SELECT id, date_of_birth, nullif(lower(trim(COLUMNS('name|email'), ' ')), '') FROM users
),
edges (source, target) AS (
    SELECT a.id, b.id FROM cleaned a JOIN cleaned b USING (email)
    UNION
    SELECT a.id, b.id FROM cleaned a JOIN cleaned b USING (first_name, last_name, date_of_birth)
),
labels (node, label) USING KEY (node) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT target, min(changed.label)
    FROM labels changed
    JOIN edges ON source = changed.node
    JOIN recurring.labels known ON known.node = target
    WHERE changed.label < known.label
    GROUP BY target
)
SELECT node AS id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
