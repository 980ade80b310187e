"""Structured Streaming versions of the audit, linkage and ledger jobs.

Each job reads appended snapshot files from a landing folder (or a path
pattern), keeps its progress in a checkpoint folder, and writes through an
exactly-once sink, so a restart after a stop neither loses nor repeats rows.
``availableNow`` runs process everything that has arrived and then stop; the
same code runs continuously with a processing-time trigger.
"""
