"""Generic table operators, independent of the film domain."""
