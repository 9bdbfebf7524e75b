"""Batch jobs. Each takes input paths, an output directory and parameters, and returns its main table.

Jobs write named tables to the output directory and overwrite them on rerun; see ``sources.tables``.
"""
