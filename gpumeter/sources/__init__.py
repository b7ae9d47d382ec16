"""I/O for the landing folder, warehouse tables, CSV exports and scratch space.

Paths can use any file system supported by the cluster's Hadoop configuration.
"""
