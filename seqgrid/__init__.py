"""seqgrid package."""
