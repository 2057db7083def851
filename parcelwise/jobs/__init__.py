"""Runnable jobs: each takes a session and the folder of landed source tables.

These are the entry points a scheduler calls. Jobs that maintain reporting tables
build a warehouse under the session's shared folder (``spark.checkpoint.dir``) and
return what they published, read back from storage.
"""
