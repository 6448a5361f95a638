"""CSV jobs: load and audit delivered lines, and export the cleaned table."""
