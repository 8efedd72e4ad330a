"""Structured Streaming jobs that update tables as files arrive.

Late data is never dropped, and every job can be stopped and restarted at any point.
"""
