"""Structured Streaming jobs for the incremental loads.

Landed tables are read as file streams: every file whose name matches
``<table>*.parquet`` in the landing folder is one arrival.  Progress lives
in each query's checkpoint; load state lives in the tables written, so a
restart from the checkpoint neither repeats nor skips work.
"""

from statline.streaming.hockey import hockey_daily, stream_hockey_daily
from statline.streaming.jobs import failure_counts, late_pitch_days, stream_failure_counts, stream_late_pitch_days
from statline.streaming.matches import new_matches, stream_new_matches

__all__ = [
    "failure_counts", "late_pitch_days", "new_matches", "hockey_daily",
    "stream_failure_counts", "stream_hockey_daily", "stream_late_pitch_days", "stream_new_matches",
]
