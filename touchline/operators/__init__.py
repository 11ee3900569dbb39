"""DataFrame transformations used by the load pipelines. None of them writes to the store."""
