"""DataFrame transformations used to build import plans and reports."""
