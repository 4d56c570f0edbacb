"""Jobs over the MIS sheets: the report pack, publishing, loading, merging and validation."""
