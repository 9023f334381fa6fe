SELECT * EXCLUDE (action, src_file, src_row) FROM snapshot_after_sync
