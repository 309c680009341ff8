"""Jobs over a folder of raw tables: each query function takes a session and
the folder, and returns the DataFrame it computes.  Reference SQL beside a
query states the same result for an independent engine."""
