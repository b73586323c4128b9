"""Batch job entry points. Each job reads its sources and writes under an output folder."""
