"""Streaming jobs that update stored results as files arrive and resume after a restart."""
