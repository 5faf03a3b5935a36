"""End-to-end jobs, from input tables or files to output folders. Each is safe to rerun."""
