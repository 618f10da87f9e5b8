"""Legal entities: the public registry, the bank's entity master, ownership and name matching."""
