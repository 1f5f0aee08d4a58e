"""Small NumPy routines that run inside tasks, on one batch or one bounded group at a time."""
