"""Readers for table folders, file drops and streams."""
