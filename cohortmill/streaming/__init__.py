"""Structured Streaming versions of the jobs, which process files as they arrive.

Results can arrive months late and must all be counted, so no job here sets a watermark or drops
late rows. Each job keeps its output and checkpoint under one folder, and can be stopped and
restarted at any point without losing or duplicating data.
"""
