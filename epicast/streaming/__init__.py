"""Incremental versions of the ingest jobs on Structured Streaming.

Each job reads landing files as a file stream under a declared schema,
keeps its progress (and any running state) in a checkpoint folder, and
writes to a sink that tolerates replays, so a stopped job restarted from
its checkpoint neither loses nor repeats rows.
"""
