"""Structured Streaming jobs over landing folders of activity-log files.

Sources are folders where log files land (Parquet files of listen_events rows, or of raw
(log_file, line_no, line) lines); each job reads them with a file stream source, so a file
is picked up once and progress survives restarts through the checkpoint folder.
"""
