"""Input sources: Kafka topics, file-backed topics, text files and tables."""
