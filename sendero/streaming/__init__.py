"""Structured Streaming jobs over the stage-event stream and landing bronze responses."""
