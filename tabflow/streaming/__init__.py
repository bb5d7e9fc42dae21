"""Structured Streaming jobs: scoring requests and keeping serving metrics current."""
