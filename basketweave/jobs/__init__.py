"""End-to-end jobs that read and validate input, apply the operators and write the results."""
