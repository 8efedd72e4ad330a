"""I/O for landing data, the staging area and warehouse tables."""
