"""Structured Streaming jobs: host traffic, sliding top hosts, sliding general stats."""
