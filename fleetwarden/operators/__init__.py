"""DataFrame-to-DataFrame transformations that never publish output or read the system clock."""
