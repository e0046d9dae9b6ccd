"""Data lake jobs implemented as Structured Streaming queries.

Every stream can be stopped at any time and restarted from its checkpoint without losing or
duplicating rows. None uses a watermark, because that would make the result depend on micro-batch
boundaries.
"""
