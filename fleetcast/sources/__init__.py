"""Scans of the metric files, the algorithm registry and the machine trace."""
