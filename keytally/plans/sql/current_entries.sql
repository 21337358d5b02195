SELECT key, value, batch_id FROM current_entries
