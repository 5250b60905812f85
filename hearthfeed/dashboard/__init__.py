"""The twelve dashboard cards and the job that refreshes them all."""
