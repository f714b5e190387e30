"""Composed jobs: queue draining, the intake run, named-table loads."""
