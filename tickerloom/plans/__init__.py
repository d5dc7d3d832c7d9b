"""Batch jobs that validate inputs, apply operators, write results to the lake and report the outcome."""
