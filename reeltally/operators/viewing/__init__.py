"""Playback analytics: titles, audiences, sessions and load."""
