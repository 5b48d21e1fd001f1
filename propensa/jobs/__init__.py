"""Batch entry points: each reads its inputs, applies the plans, reports and writes a result."""
