"""Combine project facts, directory profiles and the registry into one row per contractor."""
