"""Streaming loads in Append, Update and Complete mode, and compaction."""
