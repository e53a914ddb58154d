"""Structured Streaming jobs of the reading service.

Every job reads a folder as a stream, keeps its progress in a checkpoint
folder, and writes through ``foreachBatch`` into outputs keyed by batch id,
so a replayed batch overwrites exactly what its first attempt wrote.
"""
