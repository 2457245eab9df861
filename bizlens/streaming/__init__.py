"""Structured Streaming versions of the analyses that must stay current as rows arrive."""
