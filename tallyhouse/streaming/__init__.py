"""Streaming jobs that watch a folder and incrementally update tables as files arrive."""
