SELECT * FROM starts
