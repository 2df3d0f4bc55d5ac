"""Multi-step jobs that modify stored data: imports, polling and maintenance."""
