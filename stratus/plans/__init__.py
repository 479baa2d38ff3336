"""Ready-to-run jobs: read-only reports over a data folder, and jobs that write tables."""
