WITH shares AS (
    SELECT release_date, genre_name, 1 / count(*) OVER (PARTITION BY imdb_id_ref) AS share
    FROM ${film_genres}
    UNION ALL
    SELECT release_date, '', 1 FROM ${current_films}
),
by_period AS (
    SELECT unnest([strftime(release_date, '%Y-%m'),
                   year(release_date) || '-Q' || quarter(release_date),
                   year(release_date)::VARCHAR, 'ALL']) AS period,
           genre_name, share
    FROM shares
    WHERE release_date BETWEEN DATE '2025-01-01' AND DATE '2028-01-01'
)
SELECT period, genre_name, count(*) AS films, sum(share) AS allocated_films
FROM by_period
GROUP BY ALL
