WITH last_changes AS (
    SELECT DISTINCT ON (film_id) *
    FROM film_changes
    WHERE epoch_us(changed_at) <= epoch_us(TIMESTAMP '2026-03-02 00:00:00')
    ORDER BY film_id, change_id DESC
)
SELECT film_id, title, release_date, price, rating, user_rating
FROM last_changes
WHERE change_type <> 'delete'
UNION ALL
SELECT * FROM films ANTI JOIN last_changes USING (film_id)
