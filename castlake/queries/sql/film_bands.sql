SELECT *,
       CASE WHEN user_rating >= 4.5 THEN 'Excellent' WHEN user_rating >= 4.0 THEN 'GOOD'
            WHEN user_rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_category
FROM films
