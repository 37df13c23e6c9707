"""Read source extracts and write results."""
