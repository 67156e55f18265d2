"""Structured Streaming jobs that incrementally update workspace tables from new rows and files.

Each ``start_*`` function takes a stream and returns the running query. By default the query
processes all available data and stops, and the next run resumes from its checkpoint. Given a
trigger interval, it keeps running. Jobs that take ``data_dir`` do one incremental run over a
table's files and return the stored result.
"""
