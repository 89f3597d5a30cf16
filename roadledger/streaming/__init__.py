"""Streaming jobs that incrementally update stored tables as records arrive.

Reports can arrive months late, so no job sets a watermark or drops late data. Results are
independent of arrival order, batch size and restarts.
"""
