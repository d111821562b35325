"""End-to-end jobs that read input folders, chain operators and write the results."""
