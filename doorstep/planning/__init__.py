"""Proposals for dispatchers: balanced vehicle loads, and routes that miss fewer delivery slots."""
