"""Writers: landing batches, dated datasets, control tables and marts."""
