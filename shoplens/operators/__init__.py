"""Reports over the shopper event log, each a ``DataFrame -> DataFrame`` function."""
