WITH views (view_name, names, row_count, distinct_counts) AS (
    SELECT 'Film Dimension',
           ['sk_film_release', 'Movie Title', 'Poster URL', 'Genre List', 'Cast Members',
            'IMDb ID'],
           count(*),
           [count(DISTINCT sk_film_release), count(DISTINCT movie_title),
            count(DISTINCT poster_url), count(DISTINCT genres), count(DISTINCT cast_members),
            count(DISTINCT imdb_id_ref)]
    FROM ${film_dimension_load}
    UNION ALL
    SELECT 'Calendar Dimension',
           ['sk_date', 'Date', 'Day Name', 'Month Name', 'Year', 'Quarter', 'Week Number',
            'Is Weekend', 'Day Offset', 'Month Offset', 'Year Offset'],
           count(*),
           [count(DISTINCT sk_date), count(DISTINCT date_actual), count(DISTINCT day_name),
            count(DISTINCT month_name), count(DISTINCT year_actual), count(DISTINCT quarter_actual),
            count(DISTINCT week_of_year), count(DISTINCT is_weekend), count(DISTINCT day_offset),
            count(DISTINCT month_offset), count(DISTINCT year_offset)]
    FROM ${date_dimension_load}
    UNION ALL
    SELECT 'Actor Dimension', ['sk_actor', 'Actor Name'], count(*),
           [count(DISTINCT sk_actor), count(DISTINCT actor_name)]
    FROM ${actor_dimension_load}
    UNION ALL
    SELECT 'Genre Dimension', ['sk_genre', 'Genre Name'], count(*),
           [count(DISTINCT sk_genre), count(DISTINCT genre_name)]
    FROM ${genre_dimension_load}
    UNION ALL
    SELECT 'Film Actor Link', ['sk_film_release', 'sk_actor'], count(*),
           [count(DISTINCT sk_film_release), count(DISTINCT sk_actor)]
    FROM ${actor_bridge_load}
    UNION ALL
    SELECT 'Film Genre Link', ['sk_film_release', 'sk_genre'], count(*),
           [count(DISTINCT sk_film_release), count(DISTINCT sk_genre)]
    FROM ${genre_bridge_load}
    UNION ALL
    SELECT 'Release Facts', ['sk_film_release', 'sk_date', 'Release Count'], count(*),
           [count(DISTINCT sk_film_release), count(DISTINCT sk_date), count(DISTINCT release_count)]
    FROM ${release_fact_load}
)
SELECT view_name, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name,
       row_count, unnest(distinct_counts) AS distinct_count
FROM views
