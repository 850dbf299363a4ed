"""Structured Streaming jobs. Each stores its tables and checkpoint under one output directory.

A job restarted on the same directory resumes from its checkpoint without losing or duplicating
data. ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the job processes
all available data and stops.
"""
