"""Patient visit history: first and last stays, readmissions and office attribution."""
