"""Named queries: each takes ``(spark, root)`` where ``root`` is a folder of tables."""
