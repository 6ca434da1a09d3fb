"""DataFrame operators shared across jobs. None of them sends an unbounded group to one task."""
