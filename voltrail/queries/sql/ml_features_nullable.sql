SELECT * EXCLUDE (threshold) FROM labelled
