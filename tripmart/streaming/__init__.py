"""Structured Streaming loads: monthly files picked up as they arrive and
landed, or merged into the fact, once each across restarts and replays."""
