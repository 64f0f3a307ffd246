"""DataFrame-to-DataFrame transformations, independent of storage layout and file I/O."""
