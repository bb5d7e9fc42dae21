"""Jobs: compositions of operators that read tables, do a unit of work and write results."""
