"""Jobs over landing-table directories: the pipeline, reports and stored tables."""
