SELECT * EXCLUDE (page_id, group_no, entry_no) FROM ${stream_page_ingest}
