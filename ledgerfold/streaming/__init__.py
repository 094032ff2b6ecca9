"""Structured Streaming jobs that keep tables up to date.

No job uses a watermark, so late-arriving legs and flows are never dropped. State is therefore retained for
every key and belongs in the RocksDB state store, which ``build_session`` selects.
"""
