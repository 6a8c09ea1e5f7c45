"""Structured Streaming drivers that keep the read models current."""
