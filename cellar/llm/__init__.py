"""Operators that turn raw documents and web pages into training data.

Each module holds one operator that takes and returns DataFrames: license
lookup, reproducible sharding, near-duplicate joins, repeated-passage removal,
quality rules, sequence packing, byte-pair encoding, training-order shards,
web archives, exact nearest-neighbour search, filter audits and spelling
variants.  ``queries`` applies them to
whole tables.
"""
