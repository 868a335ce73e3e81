"""Structured Streaming jobs that update tables incrementally as records arrive.

Reviews can be months late and duplicates can arrive after any delay, so no job uses a watermark or
drops late data. Results do not depend on arrival order, batch boundaries or restarts.
"""
