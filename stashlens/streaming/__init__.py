"""Structured Streaming jobs that incrementally update the report metrics.

None of them uses a watermark: rows can arrive weeks late and must still be counted.
"""
