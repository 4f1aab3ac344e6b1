"""Jobs that export the files for a release."""
