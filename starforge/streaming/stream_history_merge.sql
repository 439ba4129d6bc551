FROM ${release_history_merge}
