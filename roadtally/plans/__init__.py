"""Reports, audits, layered runs and job entry points."""
