"""Replay and analysis of taxi trip records on Spark.

Raw trip files get a deterministic identity per row, are normalized into UTC instants and
integer amounts or set aside with a stable reason code, and are published to, or read back
from, a keyed at-least-once event log. On that base the package keeps an outcome ledger
that counts nothing twice, hourly per-zone statistics, run counters and threshold alerts,
and reconciles them with their sources.

Modules:

- ``functions``: column expressions (exact decimal text, wall-clock time, zone ids, hashes).
- ``sources``: trip files, their fingerprints, the zone lookup, the event log and catalogs.
- ``operators``: DataFrame-to-DataFrame steps (normalize, decode, gate, claim, dedupe, ...).
- ``plans``: whole jobs over a folder of tables, one per reported query.
- ``streaming``: the same jobs as Structured Streaming queries with checkpoints.
"""
