"""DataFrame-to-DataFrame operators of the early default job."""
