"""Inputs: stored tables, topics (Kafka) and landing folders of text files."""
