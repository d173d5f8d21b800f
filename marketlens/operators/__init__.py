"""DataFrame-to-DataFrame operators over listings, files and fit timings."""
