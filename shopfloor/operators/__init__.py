"""DataFrame -> DataFrame building blocks of the retail jobs."""
