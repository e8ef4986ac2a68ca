"""Streaming jobs over a landing folder of point-of-sale CSV files.

The folder is read as a file stream, one landed file per trigger by default,
oldest first.  Landed files are raw CSV (``source_format="csv"``) or files
already split into lines in the feed-line layout (``source_format="lines"``).  Progress is checkpointed, so a stopped job resumes where it
stopped.  Sinks write each increment as its own ``load_id`` partition (the
micro-batch id), so a replayed increment rewrites the same rows instead of
adding them again.
"""
