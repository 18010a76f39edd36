"""Structured Streaming jobs that incrementally update tables from incoming stay, note and export files.

Each job returns its table after processing the available files, and resumes from its checkpoint when
restarted with the same ``output`` folder. Late-arriving rows are never dropped.
"""
