SELECT * EXCLUDE (id, updated_at, action) FROM snapshot_after_sync
