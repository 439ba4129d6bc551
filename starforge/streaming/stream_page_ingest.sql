SELECT page_id, group_no, entry_no, snapshot_date, imdb_id_ref || '_' || date_text AS uk_release_id,
       movie_title, release_date, imdb_id_ref, poster_url,
       if(len(genre_items) > 0, array_to_string(genre_items, ', '), NULL) AS genres,
       if(len(credited) > 0, array_to_string(credited, ', '), NULL) AS cast_members
FROM ${page_entries}
WHERE imdb_id_ref <> '' AND movie_title <> '' AND release_date >= snapshot_date
