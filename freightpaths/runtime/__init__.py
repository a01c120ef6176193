"""How the jobs use a cluster: sessions, shared scratch space, measured checkpoints and skew-safe joins."""
