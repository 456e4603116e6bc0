"""Multi-step jobs that write, refresh and maintain output folders and tables."""
