"""Jobs that write: the warehouse load, merges and round trips."""
