"""Column functions: line parsing pieces, projects, dump file names, checked sums."""
