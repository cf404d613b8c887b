"""Batch jobs that orchestrate the operators and read and write warehouse tables."""
