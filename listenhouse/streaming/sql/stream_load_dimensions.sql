SELECT * FROM landed_ids WHERE table_name <> 'fct_plays' EXCEPT SELECT * FROM stored_ids
