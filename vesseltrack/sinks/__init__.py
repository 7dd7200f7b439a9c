"""Outputs: tables, rolling text files, topics (Kafka), console, and fan-out to several."""
