"""Structured Streaming jobs that incrementally update stored tables from incoming feeds.

Records can arrive months late and must still be processed, so no job uses a watermark.
"""
