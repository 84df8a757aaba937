"""Relational building blocks: current order state, order lines, top-1 per key, row numbering, components."""
