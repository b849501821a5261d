"""End-to-end jobs that chain operators, read inputs and write results."""
