WITH parsed AS (
    SELECT *, regexp_extract(
        line_text,
        '^COPY ([a-z0-9_]+\.[a-z0-9_]+) \(([a-z0-9_]+(?:, [a-z0-9_]+)*)\) FROM stdin;$',
        ['table_name', 'listed']
    ) AS head, string_split(head['listed'], ', ') AS names
    FROM dump_lines
),
marked AS (
    SELECT *, head.table_name <> '' AND list_unique(names) = len(names) AS opens FROM parsed
),
blocks AS (SELECT line_no AS block, head.table_name, names FROM marked WHERE opens),
placed AS (
    SELECT max(if(opens OR line_text = '\.', line_no, NULL)) OVER (ORDER BY line_no) AS block,
           [
               if(field = '\N', NULL, length(regexp_replace(field, '\\[\\tnr]', '.', 'g')))
               FOR field IN string_split(line_text, chr(9))
           ] AS lengths
    FROM marked
    QUALIFY block <> line_no
),
data_lines AS (SELECT *, len(lengths) = len(names) AS fits FROM placed JOIN blocks USING (block)),
mentions AS (
    SELECT table_name, block, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM blocks
),
table_columns AS (
    SELECT table_name, column_name,
           row_number() OVER (PARTITION BY table_name ORDER BY min([block, place]))::INT AS position
    FROM mentions
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, position,
       count(*) FILTER (fits) AS loaded_rows,
       count(*) FILTER (NOT fits) AS rejected_lines,
       count(*) FILTER (fits AND lengths[list_position(names, column_name)] IS NULL) AS null_count,
       ifnull(sum(lengths[list_position(names, column_name)]) FILTER (fits), 0)::BIGINT AS text_chars
FROM table_columns LEFT JOIN data_lines USING (table_name)
GROUP BY ALL
