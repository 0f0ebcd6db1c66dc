WITH of_users AS (
    SELECT {
        'all': count(*), 'filled': count(COLUMNS(*)), 'kinds': count(DISTINCT COLUMNS(*)),
        'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
        'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))
    }
    FROM users
),
of_films AS (
    SELECT {
        'all': count(*), 'filled': count(COLUMNS(*)), 'kinds': count(DISTINCT COLUMNS(*)),
        'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
        'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))
    }
    FROM films
),
of_film_category AS (
    SELECT {
        'all': count(*), 'filled': count(COLUMNS(*)), 'kinds': count(DISTINCT COLUMNS(*)),
        'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
        'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))
    }
    FROM film_category
),
of_actors AS (
    SELECT {
        'all': count(*), 'filled': count(COLUMNS(*)), 'kinds': count(DISTINCT COLUMNS(*)),
        'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
        'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))
    }
    FROM actors
),
of_film_actors AS (
    SELECT {
        'all': count(*), 'filled': count(COLUMNS(*)), 'kinds': count(DISTINCT COLUMNS(*)),
        'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
        'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))
    }
    FROM film_actors
),
profiles (table_name, column_name, p) AS (
    SELECT 'users', * FROM (UNPIVOT of_users ON COLUMNS(*))
    UNION ALL
    SELECT 'films', * FROM (UNPIVOT of_films ON COLUMNS(*))
    UNION ALL
    SELECT 'film_category', * FROM (UNPIVOT of_film_category ON COLUMNS(*))
    UNION ALL
    SELECT 'actors', * FROM (UNPIVOT of_actors ON COLUMNS(*))
    UNION ALL
    SELECT 'film_actors', * FROM (UNPIVOT of_film_actors ON COLUMNS(*))
)
SELECT table_name, column_name, p.all AS row_count, p.all - p.filled AS null_count,
       p.kinds AS distinct_count, p.low AS min_value, p.high AS max_value,
       p.longest::INT AS max_length
FROM profiles
