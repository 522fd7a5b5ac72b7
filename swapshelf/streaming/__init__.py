"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job streams one table from the export directory `source` and maintains its output tables in
the dataset directory `target`. By default it processes all available data, stops, and returns the
result. Rerunning with the same target resumes from the checkpoint. Pass a `Pace` with an interval
to run continuously instead.

A stream's first micro-batch buckets its lookup tables by key. Each later micro-batch reads and
rewrites only the buckets that contain its keys.
"""

from swapshelf.streaming.runner import Pace

__all__ = ["Pace"]
