SELECT * EXCLUDE (source) FROM health WHERE source = 'lake'
