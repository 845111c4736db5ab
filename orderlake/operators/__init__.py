"""DataFrame-to-DataFrame transformations of the lakehouse."""
