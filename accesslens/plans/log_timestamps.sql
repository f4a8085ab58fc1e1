SELECT "timestamp", ts FROM parsed
