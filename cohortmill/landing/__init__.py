"""Landing-zone jobs for CSV exports with inconsistent headers and possibly malformed lines.

The jobs read a table of lines with columns ``file_path``, ``line_no`` and ``line_text``, where each
file's lowest ``line_no`` is its header. No job collects a whole file into a single task.
"""
