"""Structured Streaming jobs. Each function returns a writer started by ``running.StageRunner``."""
