"""The jobs composed from operators: mentions, sellers and incremental upserts."""
