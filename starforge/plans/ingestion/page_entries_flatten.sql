SELECT page_id, group_no, entry_no, imdb_id_ref, movie_title, date_text,
       coalesce(lower(title_type), '') AS title_type, poster_url,
       coalesce(len(genre_items), 0)::INTEGER AS genre_count,
       coalesce(len(credited), 0)::INTEGER AS credit_count
FROM ${page_entries}
