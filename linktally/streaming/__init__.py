"""Streaming jobs that incrementally update tables as log lines arrive.

Log files can arrive months late, so these jobs do not use watermarks: a line always counts towards
its event date. State that grows with traffic is stored in tables partitioned by month, and each
micro-batch reads only the partitions it affects.
"""
