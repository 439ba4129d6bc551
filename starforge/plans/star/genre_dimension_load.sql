SELECT genre_name,
       coalesce(
           sk_genre,
           (SELECT coalesce(max(sk_genre), 0) FROM genre_keys)
               + row_number() OVER (PARTITION BY sk_genre IS NULL ORDER BY genre_name)
       ) AS sk_genre
FROM (SELECT DISTINCT genre_name FROM ${film_genres})
LEFT JOIN genre_keys USING (genre_name)
