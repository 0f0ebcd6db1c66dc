SELECT CASE WHEN date_of_birth <= DATE '2026-03-01'
            THEN ((20260301 - strftime(date_of_birth, '%Y%m%d')::INT) // 100000 * 10)::INT
       END AS age_band,
       CASE WHEN regexp_full_match(trim(email, ' '), '[^@]+@[^@]+')
            THEN lower(split_part(trim(email, ' '), '@', 2))
       END AS email_domain,
       count(*) AS user_count
FROM users
GROUP BY ALL
