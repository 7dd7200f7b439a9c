"""Named plans: each takes ``(spark, base_dir)`` and returns the DataFrame it computes."""
