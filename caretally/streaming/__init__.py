"""Structured Streaming jobs that incrementally update stored results as files land in the source tables.

Each call processes the data that has arrived since the previous call and returns the stored result. Rows arrive up to
weeks late and must still be counted, so no watermarks are used. Results are independent of arrival order and batch size.
"""
