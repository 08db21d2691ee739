"""Structured Streaming jobs that incrementally update stored tables as sales arrive.

Each ``stream_*`` job processes the files added to a landing folder since its last run with the same output, then
stops. The underlying ``*_writer`` accepts any stream and can be started with any trigger. Every table commits the
batch ID atomically with its rows, so a restart neither loses nor duplicates data. Sales may arrive months late and
must still be counted, so no watermark drops rows; state that grows with sales volume is kept in the stored tables.
"""
