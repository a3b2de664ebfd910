"""Structured Streaming jobs that incrementally update tables as feed rows arrive.

Late data is never dropped, so no job uses a watermark. Results do not depend on input batching or ordering.
"""
