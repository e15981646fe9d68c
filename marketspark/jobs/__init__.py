"""Restartable batch jobs that ingest exports and keep stored tables up to date."""
