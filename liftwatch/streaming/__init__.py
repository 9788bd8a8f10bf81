"""Tables updated incrementally from streams of readings, statuses and uploads."""
