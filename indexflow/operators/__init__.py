"""Stages that write: batch loads, distribution, reconciliation and profiling."""
