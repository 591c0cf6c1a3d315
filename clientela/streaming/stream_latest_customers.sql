SELECT * FROM latest_updates
