"""Readers and writers: delivered sheets, change feeds, panel results, CSV folders and stored tables."""
