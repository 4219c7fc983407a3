SELECT * EXCLUDE (source) FROM daily WHERE source = 'topic'
