"""Blocks and allocations: parsing the extracts, joining them and projecting them into the future."""
