"""Structured Streaming jobs over the feeds.

Each call works through the files that have arrived since the last call with the same ``target`` and returns the
current result. ``files_per_batch`` bounds the size of a micro-batch.

Feeds give no bound on how late a row or its redelivery can be, and a watermark would drop such rows. So these jobs keep
what they must remember in tables under ``target`` instead of in executor state. What is still open is carried from
batch to batch. What is settled goes into sorted files, and is read again only when a late row reaches back to it. A
batch thus costs the same however old the stream is and however much time it covers, and the result does not depend on
batch sizes or restarts.
"""
