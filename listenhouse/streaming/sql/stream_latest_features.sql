SELECT * FROM latest_lookups
