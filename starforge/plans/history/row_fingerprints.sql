SELECT uk_release_id, snapshot_date, md5(${listing_content}) AS fingerprint FROM release_snapshots
