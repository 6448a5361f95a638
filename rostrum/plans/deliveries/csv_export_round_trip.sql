SELECT * FROM archived_entries
