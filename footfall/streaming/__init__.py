"""Structured Streaming versions of the cleaning and counting plans.

Sources are folders that receive raw files (Parquet or JSON Lines with the declared raw schema).
Every query keeps its progress and state in a checkpoint folder, so a stopped query restarted on
the same folders resumes where it stopped. Repeats are dropped by streaming deduplication with
no watermark, because a repeat may arrive arbitrarily late; the deduplication state therefore
grows with the distinct input (review IDs for reviews, whole rows for tips and check-ins, which
have no key), and the RocksDB state store keeps it on disk.
"""
