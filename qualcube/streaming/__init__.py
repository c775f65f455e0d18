"""Structured Streaming: Bronze request files streamed into Silver with per-micro-batch
upserts, a running quality log and continuously maintained monthly counts."""
