SELECT film.change_id, film.film_id, film.changed_at AS inserted_at,
       count(DISTINCT credit.change_id) AS credits_added, min(credit.changed_at) AS first_credit_at
FROM film_changes film
LEFT JOIN cast_changes credit
       ON credit.film_id = film.film_id AND credit.change_type = 'insert'
      AND epoch_us(credit.changed_at) - epoch_us(film.changed_at) BETWEEN 0 AND 86400e6
WHERE film.change_type = 'insert'
GROUP BY ALL
