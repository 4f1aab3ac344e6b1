"""Entity resolution: matching, merging and screening records that describe the same entity."""
