"""Structured Streaming jobs: monitor, analyzer, planner and effector registry."""
