"""encore: a Spark-native star-schema builder and analytics library for music-streaming logs.

Raw activity-log lines and song files are loaded into typed staging tables, turned into a
song-play fact with user, song, artist and time dimensions, audited, and queried for
listening analytics. Everything runs as Spark DataFrame plans.

Packages:
    functions  column expressions (time parts, text rules)
    sources    raw JSON ingest, validation, and the table store
    operators  reusable DataFrame transformations (dimensions, fact, audits, analytics)
    plans      named jobs that read a folder of input tables and return one DataFrame
    streaming  Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"
