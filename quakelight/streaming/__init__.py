"""Tables maintained incrementally with Structured Streaming.

Readings and event reports can arrive weeks late and must never be dropped, so state cannot be evicted by watermark.
Most streams therefore use the stored table as their state: each micro-batch is reduced to mergeable partial
aggregates, and only the affected partitions are read and rewritten.
"""
