"""Runnable jobs: each takes a session and the folder holding the tables and returns a
DataFrame (or, for jobs that write, the written table read back)."""
