"""Structured Streaming jobs. They share the batch jobs' logic, resume from checkpoints and are safe to replay."""
