"""Data sources and storage: input files, the lake, the warehouse and the message topic."""
