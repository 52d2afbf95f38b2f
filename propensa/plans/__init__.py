"""Restartable batch jobs composed of operators and sinks."""
