"""Composite runs: the layered batch publish, exports, reconciliation and runnable jobs."""
