"""Structured Streaming jobs that incrementally update tables as schedule loads and itineraries arrive."""
