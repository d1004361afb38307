"""Read input tables and uploads, and persist results to shared storage."""
