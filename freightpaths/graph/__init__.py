"""Graph algorithms over paths of arbitrary length, implemented with iterative joins."""
