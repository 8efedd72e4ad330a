SELECT * FROM landed_ids EXCEPT SELECT * FROM stored_ids
