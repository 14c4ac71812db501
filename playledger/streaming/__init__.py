"""Structured Streaming jobs that incrementally update stored tables as plays arrive.

Plays can arrive weeks late and must not be dropped, so no job uses a watermark. Every job can be
stopped or killed at any point and restarted from its checkpoint without data loss or duplicates.
"""
