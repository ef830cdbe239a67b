FROM last_entry
