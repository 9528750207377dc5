"""Structured Streaming jobs that update reports incrementally as files arrive.

Rows can arrive days late and must still be counted, so event-time watermarks cannot bound the
state. Jobs keep their state in stored tables instead, and each micro-batch reads only the
partitions it needs.
"""
