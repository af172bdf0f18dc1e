"""Structured Streaming jobs that update tables incrementally as files arrive.

Timesteps belong to historical weather years and each run arrives complete, so event time does not indicate stream
progress. No job sets a watermark, and late data is never dropped.

Each micro-batch adds a version to a job's tables, and reads scan every version. With `compact_every`, a job compacts
a table after that many new versions, so the number of files opened per batch does not grow over time.
"""
