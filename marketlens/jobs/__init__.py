"""End-to-end batch jobs that process inputs and write results to an output directory."""
