"""Restartable jobs that write, update, export and publish the warehouse tables."""
