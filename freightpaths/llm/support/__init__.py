"""What several of the operators share: array kernels for tasks, and skew-safe building blocks for jobs."""
