"""Structured Streaming jobs: decode once, count words, score once and fan out."""
