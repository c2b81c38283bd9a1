"""Batch jobs: entry points that read stored tables, apply the layer transformations and overwrite their outputs."""
