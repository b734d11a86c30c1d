"""Incremental jobs on Structured Streaming: streaming profiles, window assignment and merges.

Sources are folders of Parquet files read as streams; progress is committed in a checkpoint
folder, so a stopped job resumes where it left off and never counts a file twice. Merged state is
stored as a snapshot per micro-batch, so a retried batch overwrites its own output instead of adding
to it.
"""
